"""Schemas and the housing preset.

The preset holds the values the listings site and the cleaning rules are
defined by: the page labels, the city centre, the URL pattern of detail
pages and the CSS classes of the page parts.  Operators take these as
parameters, so another site or city only needs another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The seventeen columns of the stored listings table, in table order.
LISTING_COLUMNS = [
    "id",
    "last_price",
    "ceiling_height",
    "year_of_construction",
    "number_of_rooms",
    "floor",
    "living_area",
    "total_area",
    "kitchen_area",
    "repair",
    "district",
    "neighborhood",
    "street",
    "house_num",
    "lat",
    "lon",
    "distance_to_center",
]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("last_price", T.IntegerType()),
        T.StructField("ceiling_height", T.DoubleType()),
        T.StructField("year_of_construction", T.IntegerType()),
        T.StructField("number_of_rooms", T.IntegerType()),
        T.StructField("floor", T.IntegerType()),
        T.StructField("living_area", T.DoubleType()),
        T.StructField("total_area", T.DoubleType()),
        T.StructField("kitchen_area", T.DoubleType()),
        T.StructField("repair", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("house_num", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("distance_to_center", T.DoubleType()),
    ]
)

# Landed crawl records: one JSON object per line of a snapshot file.
RECORD_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
)

# Parsed raw records, the table landing writes.
RAW_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("id", T.StringType()),
        T.StructField("last_price", T.StringType()),
        T.StructField("fingerprint", T.StringType()),
        T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    ]
)

GEOCODE_RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FieldRule:
    """How one listing column is read from a raw record's labels."""

    column: str
    label: str
    parser: str  # 'strict_int' | 'digits' | 'first_int' | 'first_decimal' | 'text'
    required: bool
    zero_is_null: bool = False
    reason: str | None = None  # token used in reject reasons


@dataclass(frozen=True)
class HousingPreset:
    """Site and city parameters of the listings pipeline."""

    city: str = "Минск"
    centre_lat: float = 53.902627
    centre_lon: float = 27.561216
    earth_radius_km: float = 6371.0088
    detail_url_regex: str = r"^https://kvartiry\.example\.net/sale-flats/object/([0-9]+)/\z"
    detail_url_prefix: str = "https://kvartiry.example.net/sale-flats/object/"
    teaser_class: str = "teaser-title"
    pager_class: str = "paging-list"
    active_class: str = "active"
    price_class: str = "inline-block text-subhead sm:text-body text-basic"
    params_class: str = "w-full -my-1"
    location_class: str = "w-full mb-0.5 -my-1"
    item_class: str = "relative py-1"
    unpriced_text: str = "None"
    # Labels of the listing page and the column each feeds.  The Russian
    # labels are the site's own texts.  Order here is the order in which
    # reject reasons are reported.
    fields: tuple[FieldRule, ...] = field(
        default_factory=lambda: (
            FieldRule("number_of_rooms", "Количество комнат", "strict_int", True, reason="rooms"),
            FieldRule("floor", "Этаж / этажность", "first_int", True, reason="floor"),
            FieldRule("total_area", "Площадь общая", "first_decimal", True, reason="total_area"),
            FieldRule("living_area", "Площадь жилая", "first_decimal", True, reason="living_area"),
            FieldRule("kitchen_area", "Площадь кухни", "first_decimal", False, True, reason="kitchen_area"),
            FieldRule("ceiling_height", "Высота потолков", "first_decimal", False, True, reason="ceiling_height"),
            FieldRule("year_of_construction", "Год постройки", "strict_int", False, True, reason="year"),
            FieldRule("repair", "Ремонт", "text", False),
            FieldRule("district", "Район города", "text", False),
            FieldRule("neighborhood", "Микрорайон", "text", False),
            FieldRule("street", "Улица", "text", False),
            FieldRule("house_num", "Номер дома", "text", False),
        )
    )
    # Address parts in the order the geocoder is asked for them.
    address_columns: tuple[str, ...] = ("district", "street", "neighborhood", "house_num")

    def page_spec(self) -> dict:
        """The class names the page reader selects elements by."""
        return {
            "teaser": self.teaser_class,
            "pager": self.pager_class,
            "active": self.active_class,
            "price": self.price_class,
            "params": self.params_class,
            "location": self.location_class,
            "item": self.item_class,
        }

    def field(self, column: str) -> FieldRule:
        for rule in self.fields:
            if rule.column == column:
                return rule
        raise KeyError(column)

    @property
    def mapped_labels(self) -> list[str]:
        return [rule.label for rule in self.fields]


HOUSING = HousingPreset()

# Record keys that are not page labels.
RECORD_KEYS = ("id", "last_price", "fingerprint")
