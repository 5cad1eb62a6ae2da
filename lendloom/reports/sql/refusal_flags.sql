-- uses: previous_application_features
SELECT sk_id_curr, prev_has_refused_flag AS was_refused FROM previous_application_features
