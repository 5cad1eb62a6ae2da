-- uses: pos_cash_features
SELECT * FROM pos_cash_features
