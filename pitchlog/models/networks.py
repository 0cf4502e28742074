"""Graph models of the events: passing network centrality and club entity resolution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlog.operators.components import connected_components
from pitchlog.operators.pagerank import pagerank
from pitchlog.operators.skew import salted_join
from pitchlog.sources.scratch import materialize


def compute_passing_centrality(pass_counts: DataFrame) -> DataFrame:
    """Compute each player's PageRank in their team's passing network per season, weighted by pass count."""
    edges = pass_counts.withColumnsRenamed(
        {"passer_id": "source", "receiver_id": "target", "passes": "weight"}
    )
    return pagerank(edges, ["season", "team_id"]).select(
        "season",
        "team_id",
        F.col("node").alias("player_id"),
        F.col("weight_in").cast("bigint").alias("passes_received"),
        F.col("score").alias("centrality"),
    )


def _node_id(prefix: str, column: str) -> Column:
    """Build a prefixed node id so that the id 7 and the name "7" do not collide in the same graph."""
    return F.concat(F.lit(f"{prefix}:"), F.col(column).cast("string"))


def resolve_club_identities(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group team ids linked by shared names or aliases. The smallest team id in a group is its ``club_id``."""
    team_names = materialize(
        events.filter(F.isnotnull("team_id")).select("team_id", "team_name").distinct()
    )
    team_node = _node_id("id", "team_id")
    name_node = _node_id("name", "team_name")
    # A team without a name gets a self-loop so that it still appears in the graph.
    edges = team_names.select(
        team_node.alias("a"), F.coalesce(name_node, team_node).alias("b")
    ).union(
        aliases.select(
            _node_id("name", "site_name"), _node_id("name", "canonical_name")
        )
    )
    observed_nodes = (
        team_names.select(team_node.alias("node"), "team_id")
        .unionByName(
            team_names.dropna().select(name_node.alias("node")),
            allowMissingColumns=True,
        )
        .distinct()
    )
    labelled_nodes = materialize(
        observed_nodes.join(connected_components(edges), "node")
    )
    clubs = labelled_nodes.groupBy("component").agg(
        F.min("team_id").alias("club_id"),
        F.count("team_id").alias("team_ids"),
        F.count_if(F.isnull("team_id")).alias("spellings"),
    )
    teams = labelled_nodes.filter(F.isnotnull("team_id"))
    return salted_join(teams, clubs, ["component"], spread_by=["team_id"]).drop(
        "component", "node"
    )
