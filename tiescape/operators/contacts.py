"""Find the contacts that are overrepresented in each community, to help choose its label."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, log

from tiescape.operators.graph import edges_to_arcs, count_pairs, counts_to_edges
from tiescape.operators.ordering import top_n_per_group
from tiescape.runtime import materialize, measure


def find_distinctive_contacts(
    pairs: DataFrame, nodes: DataFrame, count: int = 10
) -> DataFrame:
    """Return each community's top contacts from (src, dst) name pairs and (name, community) nodes.

    A node's contacts are all other names it is paired with, regardless of frequency or whether
    they appear in ``nodes``. ``n_members`` counts the community members linked to the contact, and
    ``n_all`` counts all nodes linked to it. ``score`` is ``n_members * log(lift)``; only positive
    scores are kept. Ranking uses scores rounded to nine decimals, with ties going to the smaller
    name.
    """
    arcs = edges_to_arcs(materialize(counts_to_edges(count_pairs(pairs)))).selectExpr(
        "src name", "dst contact"
    )
    links = arcs.join(nodes.select("name", "community"), "name").groupBy(
        "community", "contact"
    )
    links, metrics = measure(
        links.agg(F.count("*").alias("n_members")), all=F.sum("n_members")
    )
    contact_totals, community_totals = (
        materialize(links.groupBy(group_key).agg(F.sum("n_members").alias(total_col)))
        for group_key, total_col in (("contact", "n_all"), ("community", "n_links"))
    )
    lift = expr(f"n_members * {metrics['all'] or 0}D / (n_all * double(n_links))")
    scored = links.join(contact_totals, "contact").join(community_totals, "community")
    scored = scored.withColumn("score", col("n_members") * log(lift)).filter(
        "score > 0"
    )
    sort_order = [desc(F.round("score", 9)), "contact"]
    top_contacts = top_n_per_group(
        scored, ["community"], sort_order, count, "contact_rank"
    )
    return top_contacts.select(
        "community", "contact_rank", "contact", "n_members", "n_all", "score"
    )
