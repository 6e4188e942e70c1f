"""Column-level helpers built from Spark's built-in functions."""

from clickmart.functions.dates import parse_date, shop_hour
from clickmart.functions.params import param_int, param_string, param_text
from clickmart.functions.urls import page_path, url_host

__all__ = [
    "page_path",
    "param_int",
    "param_string",
    "param_text",
    "parse_date",
    "shop_hour",
    "url_host",
]
