WITH c(column_name, required, max_bytes) AS (VALUES
  ('city', true, 50), ('country', true, 50), ('lat', true, NULL), ('lng', true, NULL),
  ('model', false, 10), ('sign', true, 10), ('code', false, 10), ('energyLevel', true, NULL),
  ('energyType', false, 10), ('lastActivity', false, 50), ('manufacturer', false, 10),
  ('provider', false, 10), ('time', true, NULL), ('yyyy', true, 4), ('mm', true, 7),
  ('dd', true, 10), ('category', false, 20)
), v AS (
  SELECT unnest([
    {'n': 'city', 'isnull': city IS NULL, 'len': strlen(city)},
    {'n': 'country', 'isnull': country IS NULL, 'len': strlen(country)},
    {'n': 'lat', 'isnull': lat IS NULL, 'len': NULL},
    {'n': 'lng', 'isnull': lng IS NULL, 'len': NULL},
    {'n': 'model', 'isnull': model IS NULL, 'len': strlen(model)},
    {'n': 'sign', 'isnull': sign IS NULL, 'len': strlen(sign)},
    {'n': 'code', 'isnull': code IS NULL, 'len': strlen(code)},
    {'n': 'energyLevel', 'isnull': energyLevel IS NULL, 'len': NULL},
    {'n': 'energyType', 'isnull': energyType IS NULL, 'len': strlen(energyType)},
    {'n': 'lastActivity', 'isnull': lastActivity IS NULL, 'len': strlen(lastActivity)},
    {'n': 'manufacturer', 'isnull': manufacturer IS NULL, 'len': strlen(manufacturer)},
    {'n': 'provider', 'isnull': provider IS NULL, 'len': strlen(provider)},
    {'n': 'time', 'isnull': time IS NULL, 'len': NULL},
    {'n': 'yyyy', 'isnull': yyyy IS NULL, 'len': strlen(yyyy)},
    {'n': 'mm', 'isnull': mm IS NULL, 'len': strlen(mm)},
    {'n': 'dd', 'isnull': dd IS NULL, 'len': strlen(dd)},
    {'n': 'category', 'isnull': category IS NULL, 'len': strlen(category)}
  ]) AS x
  FROM scooter_pings
)
SELECT c.column_name, c.required,
  CAST(count(*) FILTER (WHERE x.isnull) AS BIGINT) AS nulls,
  CAST(c.max_bytes AS INT) AS max_bytes,
  CAST(count(*) FILTER (WHERE x.len > c.max_bytes) AS BIGINT) AS over_width
FROM v JOIN c ON x.n = c.column_name
GROUP BY c.column_name, c.required, c.max_bytes
