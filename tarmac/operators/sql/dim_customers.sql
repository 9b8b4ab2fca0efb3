SELECT customer_id,
  COALESCE((CASE WHEN upper(trim(nationality)) IN ('AU', 'AUS', 'AUSTRALIA', 'AUST') THEN 'AU' WHEN upper(trim(nationality)) IN ('CN', 'CHN', 'CHINA', 'PRC') THEN 'CN' WHEN upper(trim(nationality)) IN ('NZ', 'NZL', 'NEW ZEALAND') THEN 'NZ' WHEN upper(trim(nationality)) IN ('US', 'USA', 'UNITED STATES', 'UNITED STATES OF AMERICA') THEN 'US' WHEN upper(trim(nationality)) IN ('GB', 'GBR', 'UK', 'UNITED KINGDOM', 'ENGLAND', 'BRITAIN') THEN 'GB' WHEN upper(trim(nationality)) IN ('KR', 'KOR', 'KOREA', 'SOUTH KOREA') THEN 'KR' WHEN upper(trim(nationality)) IN ('IN', 'IND', 'INDIA') THEN 'IN' WHEN upper(trim(nationality)) IN ('JP', 'JPN', 'JAPAN') THEN 'JP' WHEN upper(trim(nationality)) IN ('PH', 'PHL', 'PHILIPPINES', 'PHILIPINES') THEN 'PH' WHEN upper(trim(nationality)) IN ('CA', 'CAN', 'CANADA') THEN 'CA' WHEN upper(trim(nationality)) IN ('SG', 'SGP', 'SINGAPORE') THEN 'SG' WHEN upper(trim(nationality)) IN ('TH', 'THA', 'THAILAND') THEN 'TH' END), CASE WHEN nationality IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(nationality)), ''), lambda c, i: CASE WHEN i = 1 OR regexp_matches(string_split(lower(trim(nationality)), '')[i - 1], '[\s!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~]') THEN upper(c) ELSE c END), '') END, 'NO_BOARDING_PASS') AS nationality,
  COALESCE(trim(age_group), 'NO_BOARDING_PASS') AS age_group,
  (nationality IS NOT NULL AND age_group IS NOT NULL) AS is_boarding_pass_scanned
FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY nationality ASC NULLS LAST, age_group ASC NULLS LAST) = 1
