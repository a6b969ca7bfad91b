-- Health risk by mean PM2.5: a band runs from just over `above` to `up_to`.
SELECT risk_score, risk_label, above::DOUBLE AS above, up_to::DOUBLE AS up_to
FROM (VALUES
    (1, 'Good', '-inf', '15'),
    (2, 'Moderate', '15', '35'),
    (3, 'Unhealthy for Sensitive Groups', '35', '55'),
    (4, 'Unhealthy', '55', '150'),
    (5, 'Very Unhealthy', '150', '250'),
    (6, 'Hazardous', '250', 'inf')
) AS listed(risk_score, risk_label, above, up_to)
