-- 10,000 synthetic events after the last behavior event: hashed pool draws, weighted behavior.
WITH s AS (
  SELECT (max("timestamp") // 1000) * 1000 AS start FROM behavior_events
), ids AS (
  SELECT range AS id FROM range(10000)
), u AS (
  SELECT id,
         ('0x' || substr(md5('42:userid:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS uu,
         ('0x' || substr(md5('42:itemid:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS ui,
         ('0x' || substr(md5('42:categoryid:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS uc,
         ('0x' || substr(md5('42:behavior:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS hb
  FROM ids
), slots AS (
  SELECT id, CAST(floor(uu * 100) AS BIGINT) AS su, CAST(floor(ui * 10) AS BIGINT) AS si,
         CAST(floor(uc * 5) AS BIGINT) AS sc, hb
  FROM u
)
SELECT id,
       10000 + CAST(floor(('0x' || substr(md5('42:userid_pool:' || CAST(su AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 * 10000) AS BIGINT) AS userid,
       10000 + CAST(floor(('0x' || substr(md5('42:itemid_pool:' || CAST(si AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 * 100000) AS BIGINT) AS itemid,
       10000 + CAST(floor(('0x' || substr(md5('42:categoryid_pool:' || CAST(sc AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 * 50000) AS BIGINT) AS categoryid,
       CASE WHEN 8 * 4294967296 > hb * 14 THEN 'pv'
            WHEN 10 * 4294967296 > hb * 14 THEN 'fav'
            WHEN 13 * 4294967296 > hb * 14 THEN 'cart'
            ELSE 'buy' END AS behavior,
       (SELECT start FROM s) + 10000 * id AS "timestamp"
FROM slots
