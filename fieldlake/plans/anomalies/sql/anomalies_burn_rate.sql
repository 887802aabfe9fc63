SELECT *, printf('%.1f%%', 100 * resolved / nullif(anomalies + resolved, 0)) AS burn_rate
FROM (
    SELECT coalesce(sum(anomalies), 0)::BIGINT AS anomalies,
        coalesce(sum(resolved), 0)::BIGINT AS resolved
    FROM ({{anomalies.form_counts}})
)
