-- Every label of the ledger with the merchant whose folded name it has or contains between words.
-- chr(1) goes around whatever is neither letter nor digit and at both ends, so that a marked name
-- lies in a marked text only where no letter or digit touches it.
WITH labels AS (
  SELECT coalesce(nullif(merchant_name, ''), name) AS label, count(*)::BIGINT AS transaction_count FROM bank_txns GROUP BY 1
), folded AS (
  SELECT *, nfc_normalize(trim(regexp_replace(lower(label), '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g'))) AS text FROM labels
), spellings AS (
  SELECT merchant_name, count(*) AS n,
         nfc_normalize(trim(regexp_replace(lower(merchant_name), '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g'))) AS text
  FROM bank_txns WHERE merchant_name <> '' GROUP BY 1
), merchants AS (
  SELECT text, merchant_name AS canonical, chr(1) || regexp_replace(text, '([^\p{L}\p{Nd}])', chr(1) || '\1' || chr(1), 'g') || chr(1) AS marked
  FROM spellings WHERE text <> ''
  QUALIFY row_number() OVER (PARTITION BY text ORDER BY n DESC, merchant_name) = 1
), marked AS (
  SELECT label, chr(1) || regexp_replace(text, '([^\p{L}\p{Nd}])', chr(1) || '\1' || chr(1), 'g') || chr(1) AS marked FROM folded
), inside AS (
  SELECT f.label, m.canonical
  FROM marked f JOIN merchants m ON contains(f.marked, m.marked)
  QUALIFY row_number() OVER (PARTITION BY f.label ORDER BY length(m.text) DESC, m.text) = 1
)
SELECT f.label, coalesce(m.canonical, i.canonical) AS canonical,
       CASE WHEN m.canonical IS NOT NULL THEN 'spelling' WHEN i.canonical IS NOT NULL THEN 'description' ELSE 'none' END AS matched_by,
       f.transaction_count
FROM folded f LEFT JOIN merchants m ON m.text = f.text LEFT JOIN inside i ON i.label = f.label
