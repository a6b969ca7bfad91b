SELECT * REPLACE (
    lower(regexp_replace(parameter, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS parameter,
    lower(regexp_replace(unit, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS unit)
FROM raw_deliveries
