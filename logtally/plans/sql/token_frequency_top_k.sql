WITH {delivered_lines},
counts AS (
    SELECT tok AS token, count(*) AS n
    FROM (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS tok FROM delivered WHERE line IS NOT NULL)
    WHERE tok <> '' GROUP BY 1)
SELECT CAST(rk AS BIGINT) AS rank, token, CAST(n AS BIGINT) AS n
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, token) AS rk FROM counts)
WHERE rk <= 1000
