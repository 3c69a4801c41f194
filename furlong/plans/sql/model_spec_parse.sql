-- Parsed model specs.
SELECT name, type, label,
       list_filter(string_split_regex(trim(replace(features, ',', '')), '\s+'), lambda x: x <> '') AS features_list,
       CASE WHEN use IS NOT NULL THEN 1 ELSE 0 END AS active,
       CASE WHEN lucro_teste IS NULL OR isnan(lucro_teste) THEN 1 ELSE 0 END AS pending,
       max_depth
FROM model_specs
