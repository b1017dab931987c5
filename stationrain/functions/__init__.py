"""Column functions: calendar labels, exact rounding, flags and verdicts."""

from stationrain.functions.calendar import (
    date_features, local_date, month_name, season_of)
from stationrain.functions.measures import (
    nan_to_null, rain_flag, rain_verdict, round_elevation, round_tenth,
    temp_range, tenths_mean, tenths_sum)

__all__ = ["date_features", "local_date", "month_name", "season_of", "nan_to_null", "rain_flag",
           "rain_verdict", "round_elevation", "round_tenth", "temp_range", "tenths_mean",
           "tenths_sum"]
