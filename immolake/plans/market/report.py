"""Evaluate report measures for a given grouping and set of slicers.

A measure is a function of a ``Scope``, the filter context of one report row. It can override that
context, for example to cover all cities, rentals only or the previous year. Overrides are computed
as conditional sums in a single aggregation, followed by window functions over the aggregated rows,
so they need no extra scan and no window runs over listing-level data.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from immolake.functions.columns import all_of
from immolake.functions.dates import subtract_months, period_start
from immolake.functions.numeric import decimal_mean
from immolake.operators.joins import join_null_safe
from immolake.operators.quantiles import exact_quantiles
from immolake.plans.market.model import DATE_ATTRIBUTES, get_market_listings
from immolake.plans.warehouse.star import Star
from immolake.schema import MEASURE_TYPES
from immolake.sources.scratch import materialize

GRAINS = ("day", "month", "quarter", "year")
PERIOD = "period_start"

Formula = Callable[["Scope"], Column]

# Per-listing SQL expressions that are summed to produce each total.
_ADDITIVE_EXPRESSIONS = {
    "_listings": "1L",
    **{f"_sum_{name}": name for name in MEASURE_TYPES},
    **{f"_count_{name}": f"if({name} IS NULL, 0L, 1L)" for name in MEASURE_TYPES},
}


@dataclass(frozen=True)
class View:
    """A report definition with one row per combination of ``by`` and optional ``grain`` period.

    ``slicers`` filter each attribute by a single value, a list of values or a Column condition.
    Setting a grain excludes listings with a null date, unless ``undated`` keeps them in a null period.
    """

    by: Sequence[str] = ()
    slicers: Mapping[str, object] = field(default_factory=dict)
    grain: str | None = None
    undated: bool = False

    def __post_init__(self) -> None:
        if self.grain not in (None, *GRAINS):
            raise ValueError(f"the grain must be one of {GRAINS}, not {self.grain!r}")

    @property
    def keys(self) -> list[str]:
        """The grouping keys that identify a report row."""
        return [*self.by, PERIOD] if self.grain else list(self.by)

    @property
    def attributes(self) -> set[str]:
        """The listing attributes used for filtering and grouping."""
        return {*self.by, *self.slicers, *(["date_publication"] if self.grain else [])}

    def per(self, attribute: str) -> "View":
        """Return a copy of the view that also groups by ``attribute`` and drops its slicer."""
        group_cols = self.by if attribute in self.by else (*self.by, attribute)
        return replace(
            self, by=group_cols, slicers=_drop_slicers(self.slicers, [attribute])
        )


def evaluate_formulas(
    star: Star, view: View, formulas: Mapping[str, Formula]
) -> DataFrame:
    """Return the view's keys and one column per formula for each non-empty group."""
    report = _Report(view, formulas)
    scan_filters = _build_slicer_conditions(_drop_slicers(view.slicers, report.lifted))
    listings = get_market_listings(star, report.attributes, scan_filters)
    attributes = sorted(report.attributes)
    totals = listings.selectExpr(
        *attributes,
        *(f"{expr} AS {name}" for name, expr in _ADDITIVE_EXPRESSIONS.items()),
    )
    if report.regroups:
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _ADDITIVE_EXPRESSIONS]
        totals = materialize(totals.groupBy(*attributes).agg(*sum_exprs))
    return report.compute(_Sources(star, totals))


def _drop_slicers(
    slicers: Mapping[str, object], names: Iterable[str]
) -> dict[str, object]:
    names = set(names)
    return {name: selection for name, selection in slicers.items() if name not in names}


def _build_slicer_conditions(slicers: Mapping[str, object]) -> dict[str, Column]:
    def build_condition(name: str, selection: object) -> Column:
        if isinstance(selection, Column):
            return selection
        if isinstance(selection, list | tuple | set):
            return F.col(name).isin(*selection)
        return F.col(name).eqNullSafe(selection)

    return {
        name: build_condition(name, selection) for name, selection in slicers.items()
    }


def _build_slicer_filter(slicers: Mapping[str, object]) -> Column:
    return all_of(_build_slicer_conditions(slicers).values())


def _with_period_start(
    df: DataFrame, grain: str | None, include_undated: bool = False
) -> DataFrame:
    if grain is None:
        return df
    filtered_df = df if include_undated else df.filter("date_publication IS NOT NULL")
    return filtered_df.withColumn(PERIOD, period_start("date_publication", grain))


@dataclass(frozen=True)
class _Sources:
    star: Star
    totals: DataFrame


class _Report:
    """A query plan holding the attributes, aggregates and side tables that formulas require.

    ``lifted`` names the slicers that a formula overrides, which cannot be pushed down to the
    scan. ``regroups`` is true if a formula also needs the totals under a different grouping.
    """

    def __init__(self, view: View, formulas: Mapping[str, Formula]):
        self.view = view
        self.attributes = view.attributes
        self.lifted: set[str] = set()
        self.regroups = False
        self._aggregates: dict[object, Column] = {}
        self._side_tables: dict[object, Callable[[_Sources], DataFrame]] = {}
        scope = Scope(self)
        self._shown = (scope.count() > 0).alias("_shown")
        self._columns = [
            formula(scope).alias(name) for name, formula in formulas.items()
        ]

    def aggregate(self, cache_key: object, build_expr: Callable[[], Column]) -> str:
        """Register an aggregate once per ``cache_key`` and return its column name."""
        if cache_key not in self._aggregates:
            self._aggregates[cache_key] = build_expr().alias(
                f"_aggregate_{len(self._aggregates)}"
            )
        return f"_aggregate_{list(self._aggregates).index(cache_key)}"

    def side_table(
        self, cache_key: object, build_table: Callable[[_Sources], DataFrame]
    ) -> Column:
        """Register a side table once per ``cache_key`` and return its value column.

        The value must be the last column. The others are join keys, a subset of the view's keys.
        """
        self._side_tables.setdefault(cache_key, build_table)
        return F.col(f"_side_{list(self._side_tables).index(cache_key)}")

    def regrouped(self, view: View, formulas: Mapping[str, Formula]) -> "_Report":
        """Create a subreport for another view that reuses this report's totals."""
        subreport = _Report(view, formulas)
        self.attributes |= subreport.attributes
        self.lifted |= subreport.lifted | (
            self.view.slicers.keys() - view.slicers.keys()
        )
        self.regroups = True
        return subreport

    def compute(self, sources: _Sources) -> DataFrame:
        """Aggregate the totals, join the side tables and evaluate the formulas.

        Groups excluded by the slicers are filtered out last because window functions need them.
        """
        keys = self.view.keys
        totals = _with_period_start(sources.totals, self.view.grain, self.view.undated)
        agg_df = totals.groupBy(*keys).agg(*self._aggregates.values())
        for index, build_table in enumerate(self._side_tables.values()):
            side_df = build_table(sources)
            value_col = f"_side_{index}"
            join_keys = side_df.columns[:-1]
            if join_keys:
                agg_df = join_null_safe(
                    agg_df, side_df.toDF(*join_keys, value_col), join_keys, "left"
                )
            else:
                agg_df = agg_df.withColumn(value_col, side_df.scalar())
        if not keys:
            return agg_df.select(*self._columns)
        return (
            agg_df.select(*keys, *self._columns, self._shown)
            .filter("_shown")
            .drop("_shown")
        )


@dataclass(frozen=True)
class Scope:
    """The filter context in which a measure is evaluated for one report row.

    It defaults to the listings in the row's group. ``across``, ``only``, ``to_date`` and ``earlier``
    return modified scopes; the other methods return a metric over the scope as a Column.
    """

    _report: _Report
    _pinned: Mapping[str, object] = field(default_factory=dict)
    _unsliced: frozenset[str] = frozenset()
    _ungrouped: frozenset[str] = frozenset()
    _over_time: Callable[[Column, list[str]], Column] | None = None

    @property
    def grain(self) -> str | None:
        return self._report.view.grain

    def across(self, *attributes: str) -> "Scope":
        """Return a scope that ignores the grouping and slicers on the given attributes."""
        return replace(
            self,
            _unsliced=self._unsliced.union(attributes),
            _ungrouped=self._ungrouped.union(attributes),
        )

    def only(self, **filters: object) -> "Scope":
        """Return a scope where ``filters`` override the grouping and slicers on their attributes."""
        return replace(self.across(*filters), _pinned={**self._pinned, **filters})

    def to_date(self, period: str) -> "Scope":
        """Return a month-, quarter- or year-to-date scope that includes the current period."""

        def running_total(total: Column, partition_cols: list[str]) -> Column:
            return total.over(
                Window.partitionBy(*partition_cols, F.trunc(PERIOD, period)).orderBy(
                    PERIOD
                )
            )

        return self._through_time(running_total)

    def earlier(self, months: int) -> "Scope":
        """Return a scope for the period exactly ``months`` calendar months earlier."""

        def lagged_total(total: Column, partition_cols: list[str]) -> Column:
            def lag_window(offset: int) -> WindowSpec:
                window = Window.partitionBy(*partition_cols).orderBy(
                    _calendar_index(PERIOD)
                )
                return window.rangeBetween(-offset, -offset)

            if self.grain != "day":
                return total.over(lag_window(31 * months))
            # Clamp to month end when the day does not exist in the earlier month.
            overflow_days = F.expr(
                f"day({PERIOD}) - day(add_months({PERIOD}, -{months}))"
            )
            return F.get(
                F.array(*(total.over(lag_window(31 * months + d)) for d in range(4))),
                overflow_days,
            )

        return self._through_time(lagged_total)

    def count(self) -> Column:
        """Return the number of listings, or 0 if the scope is empty."""
        return F.coalesce(self._total("_listings"), F.lit(0))

    def mean(self, measure: str) -> Column:
        """Return the mean ``prix``, ``surface`` or ``prix_par_m2`` per listing, ignoring nulls."""
        return decimal_mean(
            self._total(f"_sum_{measure}"), self._total(f"_count_{measure}")
        )

    def distinct(self, attribute: str) -> Column:
        """Count the distinct non-null values of an attribute in the current group."""
        self._own_report().attributes.add(attribute)
        return F.col(self._aggregate(F.count_distinct, attribute))

    def median(self, measure: str) -> Column:
        """Return the exact median for the current group, ignoring nulls."""
        view = self._own_report().view

        def compute_medians(sources: _Sources) -> DataFrame:
            # Join only the dimensions the view uses, so these scans can skip the large anomaly dimension.
            listings = get_market_listings(
                sources.star, view.attributes, _build_slicer_conditions(view.slicers)
            )
            listings = _with_period_start(listings, view.grain, view.undated)
            medians_df = exact_quantiles(listings, measure, {"median": 0.5}, view.keys)
            return medians_df.drop("value_count")

        return self._report.side_table(("median", measure), compute_medians)

    def rank(self, attribute: str, score: Formula) -> Column:
        """Return the row's dense rank by descending ``score`` among all values of an attribute."""
        report = self._own_report()
        view = report.view
        window = Window.partitionBy(*(key for key in view.keys if key != attribute))
        if attribute in view.by:
            unsliced_scope = replace(self, _unsliced=frozenset([attribute]))
            return F.dense_rank().over(window.orderBy(score(unsliced_scope).desc()))

        current_report = report.regrouped(view, {"score": score})
        attribute_report = report.regrouped(view.per(attribute), {"score": score})

        def compute_ranks(sources: _Sources) -> DataFrame:
            scores_df = current_report.compute(sources).withColumn("own", F.lit(True))
            all_scores_df = scores_df.unionByName(
                attribute_report.compute(sources), allowMissingColumns=True
            )
            rank_expr = F.dense_rank().over(window.orderBy(F.desc("score")))
            return (
                all_scores_df.withColumn("rank", rank_expr)
                .filter("own")
                .select(*view.keys, "rank")
            )

        return report.side_table(("rank", attribute, score), compute_ranks)

    def top(self, attribute: str, score: Formula) -> Column:
        """Return the top attribute value's ``name`` and ``score``, breaking ties by ascending name."""
        report = self._own_report()
        group_cols = [key for key in report.view.keys if key != attribute]
        attribute_report = report.regrouped(
            report.view.per(attribute), {"score": score}
        )

        def compute_top_values(sources: _Sources) -> DataFrame:
            top_expr = f"min_by(struct({attribute} AS name, score), struct(-score, {attribute}))"
            scores_df = attribute_report.compute(sources).dropna(
                subset=[attribute, "score"]
            )
            return scores_df.groupBy(*group_cols).agg(F.expr(top_expr))

        return report.side_table(("top", attribute, score), compute_top_values)

    def trailing(self, months: int, daily_formula: Formula) -> Column:
        """Return the unweighted rolling ``mean`` of a daily metric over the trailing ``months``.

        The window ends on ``anchor``, the period's last date in the date dimension. Days with no
        value are ignored, and ``days`` counts those included in the mean.
        """
        report = self._own_report()
        view = report.view
        grain = self._required_grain()
        group_cols = [name for name in view.by if name not in DATE_ATTRIBUTES]
        daily_view = View(
            group_cols, _drop_slicers(view.slicers, DATE_ATTRIBUTES), "day"
        )
        daily_report = report.regrouped(daily_view, {"figure": daily_formula})

        def compute_rolling_means(sources: _Sources) -> DataFrame:
            daily_df = daily_report.compute(sources).withColumnRenamed(
                PERIOD, "covered_day"
            )
            window_days_df = _explode_trailing_days(
                sources.star.table("dim_date"), grain, months
            )
            summary_expr = "struct(anchor, count(figure) AS days, avg(figure) AS mean)"
            return (
                daily_df.join(window_days_df, "covered_day")
                .withColumn("figure", F.expr("if(covered_day > start, figure, NULL)"))
                .groupBy(*group_cols, PERIOD, "anchor")
                .agg(F.expr(summary_expr))
                .drop("anchor")
            )

        return report.side_table(
            ("trailing", months, daily_formula), compute_rolling_means
        )

    def _own_report(self) -> _Report:
        if self._unsliced:
            raise ValueError("only counts and means can look past a row's own listings")
        return self._report

    def _required_grain(self) -> str:
        if self.grain is None:
            raise ValueError("trend measures need a view with a grain")
        return self.grain

    def _through_time(
        self, window_func: Callable[[Column, list[str]], Column]
    ) -> "Scope":
        self._required_grain()
        return replace(self.across(*DATE_ATTRIBUTES), _over_time=window_func)

    def _aggregate(self, agg_func: Callable[[Column], Column], name: str) -> str:
        report = self._report
        report.attributes.update(self._pinned)
        report.lifted.update(self._unsliced)
        slicers = _drop_slicers(report.view.slicers, self._unsliced)
        conditions = {**slicers, **self._pinned}

        def build_expr() -> Column:
            return agg_func(
                F.when(_build_slicer_filter(conditions), F.col(name))
                if conditions
                else name
            )

        return report.aggregate(
            (agg_func, name, tuple(slicers), repr(self._pinned)), build_expr
        )

    def _total(self, name: str) -> Column:
        view = self._report.view
        sum_col = self._aggregate(F.sum, name)
        if self._over_time:
            return self._over_time(
                F.sum(sum_col), [key for key in view.by if key not in self._ungrouped]
            )
        if self._ungrouped.isdisjoint(view.by):
            return F.col(sum_col)
        partition_cols = [key for key in view.keys if key not in self._ungrouped]
        return F.sum(sum_col).over(Window.partitionBy(*partition_cols))


def _calendar_index(date_col: str) -> Column:
    """Return a day index that treats every month as 31 days, so month offsets are constant."""
    return F.expr(f"(year({date_col}) * 12 + month({date_col})) * 31 + day({date_col})")


def _explode_trailing_days(dates: DataFrame, grain: str, months: int) -> DataFrame:
    """Return one row per period and covered day, with the trailing window's ``start`` and ``anchor``.

    Exploding the days turns a range join into an equi-join. The period's own days are also
    included, so it is reported even if none of its listings fall within the trailing window.
    """
    first_day = F.least(F.date_add("start", 1), PERIOD)
    return (
        _with_period_start(dates, grain)
        .groupBy(PERIOD)
        .agg(F.max("date_publication").alias("anchor"))
        .withColumn("start", subtract_months("anchor", months))
        .withColumn("covered_day", F.explode(F.sequence(first_day, "anchor")))
    )
