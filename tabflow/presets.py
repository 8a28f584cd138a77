"""Column names, thresholds and caps used by the film catalogue jobs.

Operators take these as parameters; this module holds the values the jobs use
by default so that they are stated once.
"""

# Text that pandas-style readers treat as missing when null tokens are on:
# the empty string and the eighteen default NA spellings.
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "1.#QNAN",
    "-1.#IND", "-1.#QNAN",
)

# Text the money parser treats as missing before it strips `$` and `,`.
MONEY_NULL_TEXT = ("None", "nan", "NaN")

# Placeholders that a cleaned category maps to NULL.
CATEGORY_PLACEHOLDERS = ("nan", "none", "")

# Raw catalogue columns that hold numbers written as text.
NUMERIC_TEXT_COLUMNS = ("popularity", "vote_count", "vote_average", "budget", "revenue", "runtime")

# Columns the trainer keeps, in order, and the numeric features it may use.
TRAINER_COLUMNS = (
    "title", "release_date", "budget", "revenue", "runtime", "popularity",
    "vote_average", "vote_count", "original_language",
)
TRAINER_NUMERIC_FEATURES = (
    "budget", "revenue", "runtime", "popularity", "vote_count", "release_year", "profit", "roi",
)
TRAINER_CATEGORICAL_FEATURES = ("original_language",)

# Rows missing any of these are dropped by the cleaner; the ranges it keeps.
CRITICAL_COLUMNS = ("vote_average", "vote_count", "popularity")

# Hit label from the rating.
RATING_COLUMN = "vote_average"
HIT_RATING = 7.0

# Serving sanity caps: values above are capped, values <= 0 become NULL.
SERVING_CAPS = {"budget": 5e8, "runtime": 400.0, "popularity": 1e6, "vote_count": 5e6}

# Candidate target sources for the automatic baseline, in order of preference,
# and the least number of present values a candidate needs (strictly more).
TARGET_CANDIDATES = ("revenue", "vote_average", "popularity", "vote_count")
TARGET_MIN_VALUES = 50
TARGET_QUANTILE = 0.75

# Columns that identify a film and are never features.
IDENTIFIER_COLUMNS = ("id", "imdb_id", "title", "original_title")
# A text column whose mean length is above this is long text, not a category.
LONG_TEXT_CHARS = 80
# Categories seen fewer times than this share one pooled one-hot slot.
POOLED_MIN_FREQUENCY = 10

# Classifier settings of the trainer.
LOGISTIC = {"maxIter": 100, "regParam": 0.1, "elasticNetParam": 0.0}
# The forest's last two settings only save time: each row keeps its place in every
# tree instead of walking down again, and a level of all trees takes fewer passes.
FOREST = {"numTrees": 300, "maxDepth": 10, "seed": 42, "cacheNodeIds": True, "maxMemoryInMB": 512}
BOOSTED = {"maxIter": 150, "maxDepth": 5, "seed": 42}
SVC = {"maxIter": 200, "regParam": 0.1}
BASELINE_MAX_ITER = 10147

SPLIT_SEED = 42
TEST_FRACTION = 0.2
MODEL_PREFIX = "hit_"
REPLY_DEADLINE_SECONDS = 3.0
STREAM_LATENESS = "10 minutes"
