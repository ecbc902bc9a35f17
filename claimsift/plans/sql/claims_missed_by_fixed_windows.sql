-- uses: claims, provider_window_stats, flag_providers_any_30_days
WITH fixed AS (
    SELECT provider, max(claims_in_window) AS fixed_peak FROM provider_window_stats GROUP BY ALL
), sliding AS (
    SELECT provider, max(claims_in_window) AS any_peak FROM flag_providers_any_30_days GROUP BY ALL
)
SELECT claimid, provider, claimstartdt, fixed_peak, any_peak
FROM claims JOIN fixed USING (provider) JOIN sliding USING (provider)
WHERE fixed_peak <= 50
