-- uses: bureau_corrections_merge as credits, wide_matrix
SELECT * FROM wide_matrix
