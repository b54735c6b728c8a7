"""Test loading the programme's settings from a TOML config file."""

import pytest

from screenreach.errors import SetupError
from screenreach.settings import ModelSettings, Rules, read_settings


def test_config_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "programme.toml"
    path.write_text("[rules]\nrefused_states = [5, 13]\n\n[model]\ntrees = 50\n")
    assert read_settings(str(path)) == (
        Rules(refused_states=(5, 13)),
        ModelSettings(trees=50),
    )
    assert read_settings(None) == (Rules(), ModelSettings())


@pytest.mark.parametrize(
    ("text", "message"),
    [
        (None, "Could not read"),
        ("[rules", "Could not read"),
        ("trees = 50", "belong under"),
        ("[model]\ntree = 50", "no setting tree"),
        ("[model]\ntrees = '50'", "a value like 200"),
        ("[model]\nfolds = 1", "two folds"),
        ("[rules]\nrefused_states = [4]", "only one answer"),
        ("[rules]\nhigh_potential_cut = 41.0", "a probability"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, text, message):
    path = tmp_path / "programme.toml"
    if text is not None:
        path.write_text(text)
    with pytest.raises(SetupError, match=message):
        read_settings(str(path))
