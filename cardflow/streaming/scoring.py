"""Streaming fraud scoring for payments."""

from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cardflow.models import fraud_model
from cardflow.operators.messages import read_payments
from cardflow.operators.payments import parse_history
from cardflow.schemas import MESSAGE_ID_COLUMNS
from cardflow.sources.storage import scratch_folder
from cardflow.sources.tables import BatchTable, read_history
from cardflow.sources.topic import stream_retained_messages
from cardflow.streaming.job import StreamJob


class FraudScoring(StreamJob):
    """Appends a fraud probability per non-corrupt message, using the model at ``model_path``."""

    def __init__(self, spark: SparkSession, path: str, model_path: str):
        super().__init__(spark, path)
        schema = "msg_partition bigint, msg_offset bigint, label int, score double"
        self._scores = BatchTable(spark, f"{path}/scores", schema)
        self._model = PipelineModel.load(model_path)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return fraud_model.score(
            self._model,
            read_payments(source_df).filter("NOT corrupt"),
            MESSAGE_ID_COLUMNS,
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._scores.write(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self._scores.read().drop("batch_no")


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full history export, then score the retained messages as a stream."""
    scratch_dir = scratch_folder(spark, "scoring")
    fraud_model.train(
        parse_history(read_history(spark, data_dir)), f"{scratch_dir}/model"
    )
    job = FraudScoring(spark, scratch_dir, f"{scratch_dir}/model")
    return job.run_once(stream_retained_messages(spark, data_dir)).result()
