-- uses: latest_by_key
SELECT * FROM latest_by_key
