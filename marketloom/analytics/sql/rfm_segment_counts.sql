-- uses: rfm_summary
SELECT segment, users FROM rfm_summary ORDER BY total_monetary DESC, segment
