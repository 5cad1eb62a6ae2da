-- uses: earlier_applications
SELECT * FROM earlier_applications
