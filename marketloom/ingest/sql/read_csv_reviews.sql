-- uses: csv_verdicts
SELECT record_id, delivery, readable,
       contents[1] AS review_id,
       contents[2] AS order_id,
       TRY_CAST(contents[3] AS SMALLINT) AS review_score,
       contents[4] AS review_comment_title,
       contents[5] AS review_comment_message,
       TRY_CAST(trim(contents[6]) AS TIMESTAMP) AS review_creation_date,
       TRY_CAST(trim(contents[7]) AS TIMESTAMP) AS review_answer_timestamp
FROM csv_verdicts
WHERE table_name = 'reviews'
