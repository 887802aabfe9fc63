WITH versions AS (FROM ({{submissions.store_versions}}) WHERE store_name IN ('old', 'new'))
SELECT kept.instance_key,
    if(other.landing_id IS NULL, kept.store_name || '_only', 'both') AS found_in,
    kept.landing_id, kept.form_id, kept.updated_at, kept.todays_date, kept.hhid, kept.wid,
    coalesce(len(kept.individuals), 0)::INTEGER AS individual_count,
    coalesce(other.updated_at > coalesce(kept.updated_at, '-infinity'), false) AS lost_edit
FROM versions AS kept
LEFT JOIN versions AS other
    ON other.instance_key = kept.instance_key AND other.store_name <> kept.store_name
WHERE kept.store_name = 'new' OR other.landing_id IS NULL
