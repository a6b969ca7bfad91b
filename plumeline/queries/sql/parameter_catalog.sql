-- The monitored parameters: display name, category and WHO guideline value.
SELECT parameter, display_name, category, who_threshold::DOUBLE AS who_threshold
FROM (VALUES
    ('pm25', 'PM2.5', 'Particulate Matter', 15),
    ('pm10', 'PM10', 'Particulate Matter', 45),
    ('pm1', 'PM1', 'Particulate Matter', NULL),
    ('pm4', 'PM4', 'Particulate Matter', NULL),
    ('no2', 'Nitrogen Dioxide', 'Nitrogen Compounds', 25),
    ('no', 'Nitric Oxide', 'Nitrogen Compounds', NULL),
    ('nox', 'Nitrogen Oxides', 'Nitrogen Compounds', NULL),
    ('o3', 'Ozone', 'Ozone', 60),
    ('so2', 'Sulfur Dioxide', 'Sulfur Compounds', 40),
    ('co', 'Carbon Monoxide', 'Carbon Compounds', NULL),
    ('co2', 'Carbon Dioxide', 'Carbon Compounds', NULL),
    ('bc', 'Black Carbon', 'Black Carbon', NULL),
    ('temperature', 'Temperature', 'Meteorological', NULL),
    ('humidity', 'Humidity', 'Meteorological', NULL)
) AS listed(parameter, display_name, category, who_threshold)
