-- Working and broken links per user from each link's latest account fetch.
WITH links AS (
  SELECT item_id, CASE WHEN regexp_full_match(user_id, '-?[0-9]{1,19}') THEN TRY_CAST(user_id AS BIGINT) END AS owner
  FROM bank_links
),
snap AS (SELECT json_extract_string(item, '$.item_id') AS item_id, run_seq, error FROM account_snapshots),
latest AS (SELECT item_id, arg_max(error IS NOT NULL, run_seq) AS broken, arg_max(error, run_seq) AS error FROM snap GROUP BY 1),
per AS (
  SELECT l.owner AS user_id, count(*) AS links,
         count(*) FILTER (WHERE NOT s.broken) AS working, count(*) FILTER (WHERE s.broken) AS broken,
         count(*) FILTER (WHERE s.broken AND contains(s.error, 'ITEM_LOGIN_REQUIRED')) AS reauth
  FROM links l LEFT JOIN latest s ON s.item_id = l.item_id GROUP BY 1
)
SELECT u.user_id, coalesce(p.working, 0)::BIGINT AS working_links, coalesce(p.broken, 0)::BIGINT AS broken_links,
       coalesce(p.reauth, 0)::BIGINT AS reauth_links,
       CASE WHEN p.links IS NULL OR (coalesce(p.broken, 0) > 0 AND coalesce(p.working, 0) = 0) THEN 'failed'
            WHEN coalesce(p.broken, 0) = 0 THEN 'ok' ELSE 'partial' END AS status
FROM app_users u LEFT JOIN per p ON p.user_id = u.user_id
