"""Options handed to the Kafka source and the JDBC writer."""

from __future__ import annotations

from starloom.sources import jdbc, topic


def test_kafka_options_start_at_earliest_with_cap():
    opts = topic.kafka_options("broker:9092", security={"kafka.security.protocol": "SASL_SSL"})
    assert opts["subscribe"] == "product_view"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "10000"
    assert opts["failOnDataLoss"] == "true"
    assert opts["kafka.security.protocol"] == "SASL_SSL"
    assert topic.kafka_options("b", fail_on_data_loss=False)["failOnDataLoss"] == "false"


def test_jdbc_properties():
    props = jdbc.connection_properties(user="loader", driver="org.postgresql.Driver", batchsize=500)
    assert props == {
        "batchsize": "500",
        "isolationLevel": "READ_COMMITTED",
        "user": "loader",
        "driver": "org.postgresql.Driver",
    }
