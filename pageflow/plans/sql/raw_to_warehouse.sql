{incoming}
SELECT * FROM incoming
