-- Boardings per stage and 15-minute window, late rows dropped.
WITH
rows AS (SELECT * FROM boarding_records WHERE onboarded_at IS NOT NULL AND onboard_stage_id IS NOT NULL),
loads AS (SELECT _load_id, max(onboarded_at) AS load_max FROM rows GROUP BY _load_id),
marks AS (SELECT _load_id, max(load_max) OVER (ORDER BY _load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                              - INTERVAL 6 HOUR AS watermark FROM loads),
accepted AS (SELECT r.onboard_stage_id, time_bucket(INTERVAL 15 MINUTE, r.onboarded_at) AS window_start, r.id
               FROM rows r JOIN marks m USING (_load_id)
               WHERE m.watermark IS NULL OR r.onboarded_at >= m.watermark)
SELECT onboard_stage_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(DISTINCT id) AS boardings
FROM accepted GROUP BY onboard_stage_id, window_start
