SELECT * FROM agg_city_daily
