"""Shop page types and URL normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the tracker's pagelevelid field.
PRODUCT_PAGE = "3"
CART_PAGE = "4"
ORDER_PAGE = "5"
ACCOUNT_PAGE = "6"


def page_of(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)
