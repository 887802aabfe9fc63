FROM submissions
QUALIFY row_number() OVER (PARTITION BY store_name, instance_key ORDER BY landing_id DESC) = 1
