"""Time-of-day expressions over seconds elapsed since a reference midnight."""

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def elapsed_hour(seconds: str) -> str:
    return f"floor({seconds} / {SECONDS_PER_HOUR})"


def hour_of_day(seconds: str) -> str:
    """Return the hour of the day, from 0 to 23 even when ``seconds`` is negative."""
    return f"int(pmod({elapsed_hour(seconds)}, 24))"


def time_of_day_radians(seconds: str) -> str:
    """Return the time of day as an angle in radians."""
    return f"(2 * pi() * pmod({seconds}, {SECONDS_PER_DAY}) / {SECONDS_PER_DAY})"
