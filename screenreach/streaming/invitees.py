"""Route invitees as they are added to the invitation list."""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from screenreach.model.boosting import ReceptivenessModel
from screenreach.model.scoring import ROUTING_COLUMNS, route_entries, scored_verdicts
from screenreach.model.validation import fit_scoring_model
from screenreach.operators.history import build_history
from screenreach.operators.triage import prepare_list_entries
from screenreach.session import run_in_parallel
from screenreach.settings import MODEL_SETTINGS, ModelSettings
from screenreach.sources.lists import ROUTES, OutreachLists
from screenreach.streaming.job import StreamJob, cached


class InviteeRouting(StreamJob):
    """Appends each new invitee to their route's list and records the reasons in ``routing``.

    Before the first batch, everyone in the static tables is triaged and scored once with a saved
    model. Each batch then needs a single lookup, and scores do not depend on arrival time.
    """

    def writer(
        self,
        invitees: DataFrame,
        exams: DataFrame,
        socio: DataFrame,
        calls: DataFrame,
        model_dir: str | None = None,
        settings: ModelSettings = MODEL_SETTINGS,
    ) -> DataStreamWriter:
        """Build the writer for a stream of invitees and the three static tables.

        If ``model_dir`` is not set, the first run fits a model and saves it to ``<output>/model``.
        """
        pretrained_model = model_dir and ReceptivenessModel.load(
            self.spark, model_dir, self.rules
        )
        model_fingerprint = (
            sha256(pretrained_model.trees.toDebugString.encode()).hexdigest()
            if pretrained_model
            else settings
        )
        self._require_unchanged(
            model_fingerprint, exams=exams, socio=socio, calls=calls
        )

        def score_population() -> DataFrame:
            history = build_history(exams, calls, socio, self.rules)
            model = pretrained_model or fit_scoring_model(history, settings)
            if not pretrained_model:
                model.save(f"{self.output}/model")
            return scored_verdicts(history, model)

        outreach_lists = OutreachLists(self.spark, self.output, invitees.columns)
        score_lookup = self._lookup("verdicts", score_population)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            scores_df = score_lookup.read(batch_df)
            with cached(
                route_entries(prepare_list_entries(batch_df), scores_df, self.rules)
            ) as routed_df:
                self._append(batch_id, routing=routed_df.select(*ROUTING_COLUMNS))
                writes = [
                    partial(outreach_lists.write, routed_df, route, f"batch-{batch_id}")
                    for route in ROUTES
                ]
                run_in_parallel(self.spark, *writes)

        return self._each_batch(invitees, process_batch)

    def routing(self) -> DataFrame:
        """Return every processed entry with its reason, recent call state, probability and route."""
        return self._appended("routing")
