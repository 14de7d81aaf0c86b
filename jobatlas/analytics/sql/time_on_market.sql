-- The Kaplan-Meier curve of each seniority.
WITH outcomes AS (
    SELECT $seniority AS seniority,
           ((epoch_us(coalesce(gone_at, last_seen)) - epoch_us(first_seen)) // 86400000000)::INTEGER AS days,
           count(gone_at) AS gone, count(*) - count(gone_at) AS live
    FROM ($lifecycles) JOIN ($latest_hits) USING (jobId) GROUP BY ALL
)
SELECT *, product(1 - gone / at_risk) OVER (PARTITION BY seniority ORDER BY days) AS survival
FROM (
    SELECT seniority, days, (sum(gone + live) OVER (PARTITION BY seniority ORDER BY days DESC))::BIGINT AS at_risk, gone, live
    FROM outcomes
)
