-- The feed's distinct changes whose whole line has the form of a ledger record.
WITH matched AS (
    SELECT DISTINCT change_id, changed_at, op,
           regexp_extract(
               line,
               '\A(?:"((?:[^"]|"")+)"|([^",\r\n]+)),(?:"((?:[^"]|"")+)"|([^",\r\n]+)),'
               || '("\d{4}-\d\d-01"|\d{4}-\d\d-01),'
               || '("(?:-?\d{1,16}(?:\.\d\d?)?)?"|(?:-?\d{1,16}(?:\.\d\d?)?)?),'
               || '("(?:-?\d{1,16}(?:\.\d\d?)?)?"|(?:-?\d{1,16}(?:\.\d\d?)?)?)\z',
               ['quoted_brand', 'brand', 'quoted_country', 'country', 'month', 'gross', 'net']
           ) AS field
    FROM finance_gl_feed
    WHERE op IN ('upsert', 'delete')
)
SELECT change_id, changed_at, op,
       concat(replace(field.quoted_brand, '""', '"'), field.brand) AS brand_id,
       concat(replace(field.quoted_country, '""', '"'), field.country) AS country_id,
       try_cast(trim(field.month, '"') AS DATE) AS gl_month,
       try_cast(trim(field.gross, '"') AS DECIMAL(18, 2)) AS gl_gross_revenue,
       try_cast(trim(field.net, '"') AS DECIMAL(18, 2)) AS gl_net_revenue
FROM matched
WHERE gl_month >= DATE '0001-01-01'
