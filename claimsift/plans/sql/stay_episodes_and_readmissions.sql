-- uses: claims
WITH stays AS (
    SELECT * FROM claims WHERE beneid IS NOT NULL AND dischargedt >= admissiondt
), starts AS (
    SELECT DISTINCT beneid, admissiondt AS episode_start
    FROM stays s
    WHERE NOT EXISTS (SELECT 1 FROM stays e WHERE e.beneid = s.beneid
                      AND e.admissiondt < s.admissiondt AND e.dischargedt >= s.admissiondt)
), episodes AS (
    SELECT s.beneid, episode_start, max(dischargedt) AS episode_end, count(*) AS stay_rows,
           count(DISTINCT provider) AS provider_count,
           sum(dischargedt - admissiondt)::BIGINT AS billed_days
    FROM stays s ASOF JOIN starts ON s.beneid = starts.beneid AND admissiondt >= episode_start
    GROUP BY ALL
)
SELECT *,
       (episode_start - lag(episode_end) OVER (PARTITION BY beneid ORDER BY episode_start))::INT
           AS days_since_previous,
       coalesce(days_since_previous <= 30, false) AS is_readmission
FROM episodes
