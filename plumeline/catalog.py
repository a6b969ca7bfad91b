"""Domain constants: monitored parameters, health thresholds, risk bands and polling limits."""

import math
from datetime import timedelta
from typing import NamedTuple


class Parameter(NamedTuple):
    name: str
    display_name: str
    category: str
    who_threshold: float | None = None


class RiskBand(NamedTuple):
    score: int
    up_to: float
    label: str


# Monitored parameters, with the WHO guideline value in µg/m³ where one exists.
PARAMETERS = (
    Parameter("pm25", "PM2.5", "Particulate Matter", 15.0),
    Parameter("pm10", "PM10", "Particulate Matter", 45.0),
    Parameter("pm1", "PM1", "Particulate Matter"),
    Parameter("pm4", "PM4", "Particulate Matter"),
    Parameter("no2", "Nitrogen Dioxide", "Nitrogen Compounds", 25.0),
    Parameter("no", "Nitric Oxide", "Nitrogen Compounds"),
    Parameter("nox", "Nitrogen Oxides", "Nitrogen Compounds"),
    Parameter("o3", "Ozone", "Ozone", 60.0),
    Parameter("so2", "Sulfur Dioxide", "Sulfur Compounds", 40.0),
    Parameter("co", "Carbon Monoxide", "Carbon Compounds"),
    Parameter("co2", "Carbon Dioxide", "Carbon Compounds"),
    Parameter("bc", "Black Carbon", "Black Carbon"),
    Parameter("temperature", "Temperature", "Meteorological"),
    Parameter("humidity", "Humidity", "Meteorological"),
)

# Health risk bands by mean PM2.5 in µg/m³; upper bounds are inclusive.
RISK_BANDS = (
    RiskBand(1, 15.0, "Good"),
    RiskBand(2, 35.0, "Moderate"),
    RiskBand(3, 55.0, "Unhealthy for Sensitive Groups"),
    RiskBand(4, 150.0, "Unhealthy"),
    RiskBand(5, 250.0, "Very Unhealthy"),
    RiskBand(6, math.inf, "Hazardous"),
)

PM25 = "pm25"
PARAMETER_NAMES = tuple(p.name for p in PARAMETERS)
WEATHER = tuple(p.name for p in PARAMETERS if p.category == "Meteorological")
WHO_THRESHOLDS = {
    p.name: p.who_threshold for p in PARAMETERS if p.who_threshold is not None
}

# Molar masses (g/mol) of gases with a threshold, and molar volume (L/mol) of air at 25 °C.
MOLAR_MASSES = {"no2": 46.01, "o3": 48.00, "so2": 64.07}
MOLAR_VOLUME = 24.45
MICROGRAMS = "µg/m³"

# Request limits for each poll, and the topic its results are published to.
POLL_RADIUS_KM = 25.0
STATIONS_PER_CITY = 10
LOOKBACK = timedelta(hours=20)
READINGS_TOPIC = "readings_raw"

# Keyed topic for manual upserts and deletes of individual readings.
CORRECTIONS_TOPIC = "readings.corrections"

# Ranking lookback in days from the report date, inclusive of both ends.
RANKING_DAYS = 30

# Composite key, since city names are not unique across countries.
CITY = ("city", "country_code")
