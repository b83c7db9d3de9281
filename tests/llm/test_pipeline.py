import corpus_pipeline
from siloscope.llm import queries
from siloscope.llm.corpus import read_documents
from siloscope.llm.quality_rules import evaluate_documents
from siloscope.llm.simhash import near_duplicate_groups


def test_each_stage_filters_previous_stage_output(spark, corpus_dir):
    docs = read_documents(spark, corpus_dir)

    def collect_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    high_quality_ids = collect_ids(
        queries.quality_scores(spark, corpus_dir).where("predicted = 1")
    )
    passed_rules_ids = collect_ids(
        evaluate_documents(docs.where(docs.doc_id.isin(high_quality_ids))).where("kept")
    )
    groups = near_duplicate_groups(docs.where(docs.doc_id.isin(passed_rules_ids)))
    deduplicated_ids = collect_ids(groups.where("doc_id = component_id"))
    assert deduplicated_ids < passed_rules_ids < high_quality_ids < collect_ids(docs)
    assert collect_ids(corpus_pipeline.run(spark, corpus_dir)) == deduplicated_ids
