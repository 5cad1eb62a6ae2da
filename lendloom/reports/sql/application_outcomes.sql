-- uses: previous_application_features
SELECT sk_id_curr, prev_approved_count AS approved_count, prev_refused_count AS refused_count
FROM previous_application_features
