-- uses: cohort_retention
SELECT * FROM cohort_retention
