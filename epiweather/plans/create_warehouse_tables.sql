-- Declared columns of the four star-schema tables, in declaration order.
SELECT * FROM (VALUES
  ('dim_date', 'date_id', 'bigint', 1), ('dim_date', 'month', 'int', 2), ('dim_date', 'year', 'int', 3),
  ('dim_city', 'city_id', 'bigint', 1), ('dim_city', 'city', 'string', 2), ('dim_city', 'state', 'string', 3),
  ('dim_city', 'population', 'double', 4),
  ('fact_climate', 'climate_id', 'bigint', 1), ('fact_climate', 'precip_mm', 'double', 2),
  ('fact_climate', 'temp_max_c', 'double', 3), ('fact_climate', 'temp_mean_c', 'double', 4),
  ('fact_climate', 'temp_min_c', 'double', 5), ('fact_climate', 'humidity_pct', 'double', 6),
  ('fact_climate', 'date_id', 'bigint', 7), ('fact_climate', 'city_id', 'bigint', 8),
  ('fact_cases', 'case_id', 'bigint', 1), ('fact_cases', 'cases', 'bigint', 2), ('fact_cases', 'date_id', 'bigint', 3),
  ('fact_cases', 'city_id', 'bigint', 4), ('fact_cases', 'climate_id', 'bigint', 5)
) AS t(table_name, column_name, data_type, ordinal)
