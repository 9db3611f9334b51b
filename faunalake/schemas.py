"""Schemas for the API's documents and all stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def make_struct(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with the given nullable fields appended."""
    return StructType([*schema, *make_struct(**fields)])


_NAME_STRUCT = make_struct(name=TEXT)

# All document fields are required except VARIANT fields, which are optional and accept any value.
LISTING_PAGE_SCHEMA = make_struct(
    results=ArrayType(make_struct(name=TEXT, url=TEXT)),
    next=VARIANT,
    previous=VARIANT,
    count=VARIANT,
)
DOCUMENT_SCHEMAS = {
    "creature": make_struct(
        id=LONG,
        name=TEXT,
        height=LONG,
        weight=LONG,
        types=ArrayType(make_struct(type=_NAME_STRUCT)),
        stats=ArrayType(make_struct(base_stat=LONG, stat=_NAME_STRUCT)),
    ),
    "generation": make_struct(creature_species=ArrayType(_NAME_STRUCT)),
    "move": make_struct(
        name=TEXT, accuracy=DOUBLE, learned_by_creature=ArrayType(_NAME_STRUCT)
    ),
    "habitat": make_struct(name=TEXT, creature_species=ArrayType(_NAME_STRUCT)),
}
RESOURCES = tuple(DOCUMENT_SCHEMAS)

LISTINGS = "api_listings"
RESPONSES = "api_responses"
INFO = "creature_info"
GENERATIONS = "creature_generations"
MOVES = "creature_moves"
HABITATS = "creature_habitats"
BASE_STATS = "creature_base_stats"
LAKE_OBJECTS = "lake_objects"

WAREHOUSE_TABLES = (INFO, GENERATIONS, MOVES, HABITATS, BASE_STATS)

TABLE_SCHEMAS = {
    LISTINGS: make_struct(
        listing_id=LONG,
        crawl_date=DATE,
        resource=TEXT,
        url=TEXT,
        status=INT,
        body=TEXT,
        fetched_at=TIMESTAMP,
    ),
    RESPONSES: make_struct(
        response_id=LONG,
        crawl_date=DATE,
        resource=TEXT,
        name=TEXT,
        url=TEXT,
        status=INT,
        body=TEXT,
        fetched_at=TIMESTAMP,
        elapsed_ms=LONG,
    ),
    INFO: make_struct(id=LONG, name=TEXT, height=LONG, weight=LONG, types=TEXT),
    GENERATIONS: make_struct(generation_name=TEXT, creature_name=TEXT),
    MOVES: make_struct(
        learned_by_creature=TEXT, move_id=LONG, move_name=TEXT, move_accuracy=DOUBLE
    ),
    HABITATS: make_struct(habitat=TEXT, creature_name=TEXT),
    BASE_STATS: make_struct(
        id=LONG, creature_name=TEXT, base_stat_name=TEXT, base_stat=LONG
    ),
    LAKE_OBJECTS: make_struct(
        version_id=LONG, object_path=TEXT, size_bytes=LONG, written_at=TIMESTAMP
    ),
}

# The column that holds the creature or species name in each warehouse table.
NAME_COLUMNS = {
    INFO: "name",
    GENERATIONS: "creature_name",
    MOVES: "learned_by_creature",
    HABITATS: "creature_name",
    BASE_STATS: "creature_name",
}

STAT_NAMES = ("vigor", "strike", "guard", "focus", "ward", "pace")
