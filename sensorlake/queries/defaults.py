"""Default arguments for the built-in queries."""

from datetime import date, datetime

TODAY = date(2025, 4, 7)

COUNTRY = "Varnesia"
SELECTED_COUNTRIES = ("Varnesia", "Kédrovia", "Ny'Harrow", "Sul Tavera")
MAIN_POLLUTANTS = ("co", "no2", "o3", "pm10", "pm25", "so2")

CHART_START = datetime(2025, 3, 1)
CHART_END = datetime(2025, 3, 31)

# Models train on data before this cutoff and predict from the cutoff onwards.
PREDICTION_START = datetime(2025, 3, 15)

# Run name recorded in the store's logs for replayed jobs.
RUN = "snapshot"
