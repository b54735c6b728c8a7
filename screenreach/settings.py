"""Programme codes and model settings. The defaults are the values currently in use."""

import tomllib
from dataclasses import asdict, dataclass, replace

from screenreach.errors import SetupError


@dataclass(frozen=True)
class Rules:
    """Code definitions for the source records, and thresholds for the routing rules."""

    # Either spelling of the city, then everything up to the last "district" character.
    district_pattern: str = "(?:台南市|臺南市)(.+區)"

    # This programme's invitation item codes, and the list's flag for a first screening.
    repeat_item: int = 3
    first_item: int = 4
    first_time_flag: str = "V"

    # Call outcome codes. Unreachable covers wrong or disconnected numbers and deceased people.
    receptive_states: tuple[int, ...] = (2, 3, 8, 9, 11)
    unreceptive_states: tuple[int, ...] = (4, 6, 7)
    refused_states: tuple[int, ...] = (5,)
    unreachable_states: tuple[int, ...] = (1, 10, 12)

    # The exam result code for "no findings"; higher codes indicate findings.
    clear_result: int = 0

    # Education and economic codes to one-hot encode; -1 means "not stated".
    edu_codes: tuple[int, ...] = (-1, 1, 2, 3, 4, 5, 6, 7)
    eco_codes: tuple[int, ...] = (-1, 0, 1, 2, 3)

    # Years use the Republic of China calendar (Gregorian year minus 1911).
    min_call_year: int = 100
    lookback_years: int = 4

    # Yearly reports list records outside this range separately as typos. Not used for routing.
    plausible_years: tuple[int, int] = (80, 150)

    high_potential_cut: float = 0.41

    def __post_init__(self) -> None:
        states = self.receptive_states + self.unreceptive_states
        states += self.refused_states + self.unreachable_states
        if len(set(states)) < len(states):
            raise SetupError("A call state can stand for only one answer.")
        if self.lookback_years < 1 or not 0 <= self.high_potential_cut <= 1:
            raise SetupError(
                "The look-back must be a year or more, and the cut a probability."
            )


@dataclass(frozen=True)
class ModelSettings:
    """Cross-validation, oversampling and training settings for the receptiveness model."""

    folds: int = 5
    seed: int = 1012
    accuracy_cut: float = 0.5

    oversample: bool = True
    neighbours: int = 5
    exact_neighbours: bool = True
    oversampling_seed: int = 42

    trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.1
    min_leaf_rows: int = 100
    feature_share: float = 0.1

    # Maximum number of bins per feature; trees split only at bin boundaries. The default gives
    # each whole-year age its own bin.
    max_bins: int = 64

    def __post_init__(self) -> None:
        if self.folds < 2 or min(self.neighbours, self.trees, self.min_leaf_rows) < 1:
            raise SetupError(
                "The model needs two folds, and one neighbour, tree and row per leaf."
            )

    @property
    def kept_fold(self) -> int:
        """The fold held out from the model that scores invitees."""
        return self.folds - 1


RULES = Rules()
MODEL_SETTINGS = ModelSettings()


def _apply_overrides(
    defaults: Rules | ModelSettings, overrides: dict
) -> Rules | ModelSettings:
    default_values = asdict(defaults)
    overrides = {
        name: tuple(x) if isinstance(x, list) else x for name, x in overrides.items()
    }
    for name, value in overrides.items():
        if name not in default_values:
            raise SetupError(
                f"There is no setting {name}. Choose from: {', '.join(default_values)}."
            )
        if type(value) is not type(default_values[name]):
            raise SetupError(
                f"The setting {name} takes a value like {default_values[name]!r}."
            )
    return replace(defaults, **overrides)


def read_settings(path: str | None) -> tuple[Rules, ModelSettings]:
    """Return the defaults, overridden by a TOML file's ``[rules]`` and ``[model]`` tables."""
    if path is None:
        return RULES, MODEL_SETTINGS
    try:
        with open(path, "rb") as file:
            config = tomllib.load(file)
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SetupError(f"Could not read the settings in {path}: {error}") from error
    if unknown_keys := config.keys() - {"rules", "model"}:
        raise SetupError(
            f"Settings belong under [rules] or [model]: {', '.join(sorted(unknown_keys))}."
        )
    rule_overrides = config.get("rules", {})
    model_overrides = config.get("model", {})
    return _apply_overrides(RULES, rule_overrides), _apply_overrides(
        MODEL_SETTINGS, model_overrides
    )
