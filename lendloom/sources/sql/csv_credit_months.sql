-- uses: csv_rows
SELECT
    wholes['SK_ID_BUREAU'] AS sk_id_bureau,
    numbers['MONTHS_BALANCE'] AS months_balance,
    texts['STATUS'] AS status
FROM csv_rows
WHERE source = 'bureau_balance'
