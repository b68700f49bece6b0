"""The catalog's fixed column layout and the change feed's field names."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 catalog columns in catalog order, with their Spark SQL types.
CATALOG_TYPES: list[tuple[str, str]] = [
    ("appID", "bigint"),
    ("name", "string"),
    ("short_description", "string"),
    ("developer", "string"),
    ("publisher", "string"),
    ("genre", "string"),
    ("tags", "string"),
    ("type", "string"),
    ("categories", "string"),
    ("owners", "string"),
    ("positive_reviews", "bigint"),
    ("negative_reviews", "bigint"),
    ("price", "bigint"),
    ("initial_price", "string"),
    ("discount", "string"),
    ("ccu", "string"),
    ("languages", "string"),
    ("platforms", "string"),
    ("release_date", "string"),
    ("required_age", "string"),
    ("website", "string"),
    ("header_image", "string"),
]

CATALOG_COLUMNS: list[str] = [name for name, _ in CATALOG_TYPES]

BIGINT_COLUMNS: frozenset[str] = frozenset(n for n, t in CATALOG_TYPES if t == "bigint")

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField(name, T.LongType() if t == "bigint" else T.StringType(), True)
        for name, t in CATALOG_TYPES
    ]
)

# Display labels shown for each column when a user selects '*', in catalog order.
DISPLAY_LABELS: dict[str, str] = {
    "appID": "App ID",
    "name": "App Name",
    "short_description": "Description",
    "developer": "Developer",
    "publisher": "Publisher",
    "genre": "Genre",
    "tags": "Tags",
    "type": "Type",
    "categories": "Categories",
    "owners": "Owners",
    "positive_reviews": "Positive Reviews",
    "negative_reviews": "Negative Reviews",
    "price": "Price",
    "initial_price": "Initial Price",
    "discount": "Discount",
    "ccu": "CCU",
    "languages": "Languages",
    "platforms": "Platforms",
    "release_date": "Release Date",
    "required_age": "Required Age",
    "website": "Website",
    "header_image": "Header Image",
}

# Numeric features k-means may use; price is in cents and is never rescaled.
FEATURES: tuple[str, ...] = ("price", "positive_reviews", "negative_reviews")

# Catalog fields an upsert in the change feed may set.
UPDATE_FIELDS: tuple[str, ...] = (
    "name",
    "price",
    "positive_reviews",
    "negative_reviews",
    "release_date",
)

ID = "appID"
