-- uses: installments_features
SELECT sk_id_curr, inst_dpd_trend AS dpd_trend FROM installments_features
