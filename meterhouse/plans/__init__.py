"""Pipelines that span multiple layers: monthly runs, resumed runs, backfills and reissued months."""
