"""Incrementally apply new, edited and deleted posts to a loaded graph."""

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.bronze import is_identifiable
from claimloom.operators.frames import count_by, key_filter, join_lookup, union_by_name
from claimloom.operators.mentions import split_sentences
from claimloom.operators.triples import find_posts_mentioning
from claimloom.plans import gold
from claimloom.plans.changes import as_upsert, changed_rows
from claimloom.plans.end_to_end import CANONICAL, GraphRun
from claimloom.plans.extraction import (
    REJECTED_TRIPLES,
    TEACHER_TRIPLES,
    extract_with_students,
)
from claimloom.plans.graph import (
    EDGES,
    ELEMENTS,
    NODES,
    POST,
    Scope,
    compare_tables,
    load_graph,
)
from claimloom.plans.ingest import POSTS
from claimloom.plans.pictures import IMAGE_TABLE_KEYS, image_tables
from claimloom.plans.silver import silver_changes
from claimloom.schemas import COMMUNITY_PARTITION_COLUMNS, POST_KEY, create_empty_df
from claimloom.session import measured_broadcasts
from claimloom.sources.scratch import (
    run_concurrently,
    materialise,
    materialise_with_count,
    scratch_scope,
)
from claimloom.sources.store import Replace, Upsert, Version

REPORT_TABLE = "refresh_report"

_NEW_POSTS = "arrived_posts"
_REGROUPED_COMMUNITIES = "regrouped_communities"
_SOURCE_POST_KEY = ["subreddit", "source_post_id"]
_ENTITY_KEY = gold.TABLE_KEYS[gold.ENTITIES]
_ENTITY_NAME_COLUMNS = [*_ENTITY_KEY, "entity_type", "entity_name"]


class GraphRefresh(GraphRun):
    """A run that can be refreshed incrementally, producing the same graph as a full rebuild.

    Text is processed only for newly ingested posts and posts that mention an entity whose group
    changed. Aliases are regrouped only in communities with changed entities. Statuses and images
    depend on a whole community, so they are recomputed for each affected community. Only changed
    rows are written.

    Triples and vectors are assumed to arrive with their posts. A run that extracts its own triples
    processes new posts with its existing entity names and model.
    """

    def refresh(self) -> DataFrame:
        """Process new input and return inserted, updated, retired and kept row counts per table.

        An interrupted run or refresh is completed first. Without new input, nothing is committed
        and the result is empty.
        """
        self.run()
        resumed = self._carry_through()
        self._take_in()
        if self._carry_through() or resumed:
            return self.journal.read(REPORT_TABLE)
        return create_empty_df(
            self.spark, "table_name string, outcome string, n_rows bigint"
        )

    @property
    def _step(self) -> int:
        return self.journal.version().progress["bronze"]

    def _intake(self) -> dict:
        """Return the commit metadata of the latest bronze ingestion."""
        versions = map(self.journal.version, reversed(self.journal.version_numbers()))
        return next(v.notes for v in versions if v.notes.get("stage") == "bronze")

    def _take_in(self) -> None:
        """Append new input to bronze and record any changes in the journal as a pending refresh."""
        previous_version = self._intake()["version"]
        with scratch_scope(self.spark), measured_broadcasts(self.spark):
            current_version = self._fill_bronze().number
            new_posts = self.bronze.appended(POSTS, previous_version, current_version)
            entities = self._input("entities"), self.gold.read(gold.ENTITIES)
            new, old = (
                df.select(*_ENTITY_NAME_COLUMNS, "embedding") for df in entities
            )
            regrouped = (
                changed_rows(new, old, _ENTITY_KEY).select("subreddit").distinct()
            )
            regrouped, n_regrouped = materialise_with_count(regrouped, "regrouped")
            if not n_regrouped and new_posts.isEmpty():
                return
            post_keys = new_posts.filter(is_identifiable()).select(POST_KEY).distinct()
            versions = {
                "after": previous_version,
                "version": current_version,
                "graph": self.graph.version().number,
            }
            self.journal.commit(
                {
                    _NEW_POSTS: Replace(post_keys),
                    _REGROUPED_COMMUNITIES: Replace(regrouped),
                },
                notes={"stage": "bronze", **versions},
                writer="bronze",
                step=self._step + 1,
            )

    def _carry_through(self) -> bool:
        """Run the remaining stages of the pending refresh. Return whether one was pending."""
        if self.journal.has_applied("checks", self._step):
            return False
        with scratch_scope(self.spark), measured_broadcasts(self.spark):
            post_keys = self.journal.read(_NEW_POSTS)
            communities = post_keys.select("subreddit").union(
                self.journal.read(_REGROUPED_COMMUNITIES)
            )
            community_scope, post_scope = run_concurrently(
                self.spark,
                partial(key_filter, communities, COMMUNITY_PARTITION_COLUMNS),
                partial(key_filter, post_keys, POST_KEY),
            )
            scopes = {
                **dict.fromkeys(ELEMENTS, community_scope),
                POST.table: post_scope,
            }
            stages = partial(self._stages, self._step)
            stages(silver=self._merge_silver)()
            run_concurrently(
                self.spark,
                stages(claims=partial(self._update_claims, community_scope)),
                stages(pictures=partial(self._update_pictures, community_scope)),
            )
            graph_stage = partial(self._update_graph, community_scope, scopes)
            checks_stage = partial(self._report, scopes)
            stages(graph=graph_stage, **self._search_stages(), checks=checks_stage)()
        return True

    def _merge_silver(self) -> Version:
        ingestion = self._intake()
        new_posts = self.bronze.appended(
            POSTS, ingestion["after"], ingestion["version"]
        )
        bronze_posts = self.bronze.read(POSTS, ingestion["version"])
        writes = silver_changes(new_posts, bronze_posts, self._lexicon, self.rules)
        return self.silver.commit(writes, writer="refresh", step=self._step)

    def _gold_changes(
        self, name: str, df: DataFrame, scope: Scope, keys: list[str]
    ) -> Upsert:
        return as_upsert(changed_rows(df, scope(self.gold.read(name)), keys), keys)

    def _triples_of(self, silver: DataFrame) -> DataFrame:
        post_keys = silver.select(POST_KEY).toDF("subreddit", "post_id")

        def filter_to_posts(triples: DataFrame) -> DataFrame:
            return join_lookup(triples, post_keys, post_keys.columns, "left_semi")

        if not self.journal.has_applied("triples"):
            return filter_to_posts(self._input("raw_triples"))
        sentences = split_sentences(silver)
        entities = self._input("entities")
        extracted = [
            extract_with_students(sentences, self._schemas(), entities, self.extraction)
        ]
        if self.extraction.has(TEACHER_TRIPLES):
            extracted.append(filter_to_posts(self.extraction.read(TEACHER_TRIPLES)))
        return union_by_name(extracted)

    def _update_claims(self, community_scope: Scope) -> Version:
        read_gold = cache(self.gold.read)
        entities = self._input("entities")
        salt = self.rules.salt
        communities = self.journal.read(_REGROUPED_COMMUNITIES)
        triples = self._input("raw_triples")
        regrouped_scope = key_filter(communities, COMMUNITY_PARTITION_COLUMNS)
        groups = materialise(self._canonicalise(regrouped_scope(entities)), "groups")
        enriched_entities = gold.describe_entities(
            entities, groups, self._whole_input("catalogue_labels")
        )
        memberships = enriched_entities.unionByName(
            regrouped_scope(read_gold(gold.ENTITIES))
        )
        changed_entities = count_by(
            memberships, [*_ENTITY_NAME_COLUMNS, "canonical_id"], "n"
        ).filter("n = 1")
        post_keys = (
            self.journal.read(_NEW_POSTS)
            .union(find_posts_mentioning(triples, changed_entities))
            .distinct()
        )
        post_keys = materialise(post_keys, "reworked-posts")

        silver = materialise(
            key_filter(post_keys, POST_KEY)(self.silver.read(POSTS)), "silver"
        )
        reified = gold.accepted_claims(
            self._triples_of(silver), self._schemas(), silver, entities, salt
        )
        unchanged_groups = join_lookup(
            read_gold(CANONICAL), communities, COMMUNITY_PARTITION_COLUMNS, "left_anti"
        )
        opinions = self.inputs.opinions or self._lexicon
        tables, notes = gold.claim_tables(
            reified, groups.unionByName(unchanged_groups), opinions, self.rules
        )

        source_keys = post_keys.toDF(*_SOURCE_POST_KEY)
        unchanged_claims = join_lookup(
            community_scope(read_gold(gold.CLAIMS)),
            source_keys,
            _SOURCE_POST_KEY,
            "left_anti",
        )
        aggregates = gold.canonical_aggregates(
            unchanged_claims.unionByName(tables[gold.CLAIMS])
        )
        reprocessed_scope = key_filter(source_keys, _SOURCE_POST_KEY)
        updates = {
            **{name: (df, reprocessed_scope) for name, df in tables.items()},
            gold.AGGREGATES: (aggregates, community_scope),
            gold.ENTITIES: (enriched_entities, regrouped_scope),
            CANONICAL: (groups, regrouped_scope),
        }
        keys = {**gold.TABLE_KEYS, CANONICAL: _ENTITY_KEY}
        writes = {
            name: self._gold_changes(name, *update, keys[name])
            for name, update in updates.items()
        }
        writes[REJECTED_TRIPLES] = Replace(
            gold.rejected_triples(triples, self._schemas(), salt)
        )
        return self.gold.commit(writes, notes=notes, writer="claims", step=self._step)

    def _update_pictures(self, community_scope: Scope) -> Version:
        if self.inputs.downloads is None and "image_fetches" not in self.inputs.tables:
            return self.gold.version()
        tables = image_tables(
            *self._links_and_fetches(community_scope),
            self.gold,
            self.inputs.picture_model
        )
        return self.gold.commit(
            {
                name: self._gold_changes(
                    name, df, community_scope, IMAGE_TABLE_KEYS[name]
                )
                for name, df in tables.items()
            }
        )

    def _update_graph(
        self, community_scope: Scope, scopes: dict[str, Scope]
    ) -> Version:
        tables = self._graph_tables(community_scope, scopes[POST.table])
        load_graph(tables, self.graph, self.options.graph_batches, scopes)
        return self.graph.version()

    def _report(self, scopes: dict[str, Scope]) -> Version:
        names = [element.table for element in [*NODES, *EDGES]]
        previous_version = self._intake()["graph"]
        current = {name: self.graph.read(name) for name in names}
        new = {name: scopes[name](df) for name, df in current.items()}
        old = {
            name: scopes[name](self.graph.read(name, previous_version))
            for name in names
        }
        changes = materialise(
            compare_tables(new, old).filter("outcome != 'kept'"), "changes"
        )
        all_rows = [
            df.select(F.lit(name), F.lit(1)).toDF("table_name", "n")
            for name, df in current.items()
        ]
        written = changes.filter("outcome != 'retired'").selectExpr(
            "table_name", "-n_rows AS n"
        )
        unchanged_counts = union_by_name([*all_rows, written]).groupBy("table_name")
        unchanged_counts = unchanged_counts.agg(F.lit("kept"), F.sum("n"))
        return self.journal.commit(
            {REPORT_TABLE: Replace(changes.union(unchanged_counts))}
        )
