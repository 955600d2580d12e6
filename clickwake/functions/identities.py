"""Column expressions that identify the member, device, app and platform of a hit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickwake.functions.scalars import parse_integer, parse_integer_between
from clickwake.functions.times import format_utc_date

_MIN_MEMBER_ID_LENGTH = 10
_MEMBER_DAY_PREFIX = "CURT"

# Platform codes sent by the tracker.
PLATFORMS = {"micro_mall": 1, "android": 2, "ios": 3, "pc": 4, "wap": 5}
UNKNOWN_PLATFORM = 0

# Member segments by the child's age in months. Bounds are inclusive.
_AGE_BANDS = {"0": (0, 10), "1": (11, 12), "2": (13, 36), "3": (37, 168)}
_OTHER_AGE_BAND = "4"


def member_id(userid: Column) -> Column:
    """Return the user ID for members and null for guests, whose ID is missing or short."""
    return F.when(F.length(userid) >= _MIN_MEMBER_ID_LENGTH, userid)


def identifying_device(guid: Column) -> Column:
    """Return the device ID, or null if it is empty or the all-zero placeholder that many devices share."""
    return F.when(guid.rlike("[^0]"), guid)


def parse_app(appid: Column) -> Column:
    """Parse the app ID as a positive integer."""
    return parse_integer_between(appid, 1)


def platform_code(platform: Column) -> Column:
    """Parse a :data:`PLATFORMS` code, ignoring zero padding. Default to :data:`UNKNOWN_PLATFORM`."""
    codes = PLATFORMS.values()
    parsed_code = parse_integer_between(platform, min(codes), max(codes))
    return F.coalesce(parsed_code.cast("int"), F.lit(UNKNOWN_PLATFORM))


def age_band(months: Column) -> Column:
    """Map the child's age in months, given as a string, to a member segment."""
    age = parse_integer(months)
    bands = [F.when(age.between(*bounds), band) for band, bounds in _AGE_BANDS.items()]
    return F.coalesce(*bands, F.lit(_OTHER_AGE_BAND))


def member_day_key(timestamp: Column, userid: Column) -> Column:
    """Build the key that external systems use to look up a member's last-seen time for a given day."""
    return F.concat_ws(
        "_", F.lit(_MEMBER_DAY_PREFIX), format_utc_date(timestamp, separator=""), userid
    )
