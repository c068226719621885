{specs}
SELECT spec_id, "start", "end", CAST(row_cap AS BIGINT) AS row_cap, problems, len(problems) = 0 AS valid FROM checked
