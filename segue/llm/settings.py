"""Settings shared by the built-in corpus queries and the corpus pipeline."""

import os
import warnings

from pyspark.sql import SparkSession

from segue.llm.bpe_model import Vocabulary

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "byte_bpe_50k.json"
# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.segue.pseudonym.secret"
_PUBLIC_DEMO_KEY = "a public key, for trial runs only"


def load_vocabulary(directory: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and fall back to the public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is unset, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or _PUBLIC_DEMO_KEY
