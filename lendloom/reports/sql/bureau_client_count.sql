SELECT count(DISTINCT sk_id_curr) AS client_count FROM bureau
