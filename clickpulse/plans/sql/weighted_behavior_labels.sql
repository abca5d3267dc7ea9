-- A weighted behavior label per row id (pv 8, fav 2, cart 3, buy 1), from md5 of '42:behavior:<id>'.
WITH ids AS (
  SELECT range AS id FROM range((SELECT count(*) FROM behavior_events))
), h AS (
  SELECT id, ('0x' || substr(md5('42:behavior:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS h FROM ids
)
SELECT id,
       CASE WHEN 8 * 4294967296 > h * 14 THEN 'pv'
            WHEN 10 * 4294967296 > h * 14 THEN 'fav'
            WHEN 13 * 4294967296 > h * 14 THEN 'cart'
            ELSE 'buy' END AS label
FROM h
