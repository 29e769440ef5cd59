"""The corpus reports as commands: ``python -m tallyboard.llm COMMAND --location FOLDER``."""

from tallyboard.cli import main
from tallyboard.llm import queries

COMMANDS = (
    queries.predicted_languages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.personal_data,
    queries.near_duplicate_classes,
    queries.repeated_strings,
    queries.benchmark_contamination,
    queries.nearest_embeddings,
    queries.token_round_trips,
    queries.balanced_shards,
)

if __name__ == "__main__":
    main(offered=COMMANDS)
