-- PR rows that do not cover exactly one vehicle.
SELECT row_id, CAST(nop AS BIGINT) AS nop FROM pr_feed WHERE nop IS DISTINCT FROM 1
