"""Self-contained HTML dashboards per site, with a completion rate line chart and an order volume bar chart.

Pages are rendered with Spark string functions and can be viewed without JavaScript or network access.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitegauge.functions.names import file_stem
from sitegauge.plans.mart import compute_monthly_kpis
from sitegauge.plans.series import select_chart_points
from sitegauge.sinks.files import repartition_by_file, write_file_per_row
from sitegauge.sources.tables import read_orders_and_lots
from sitegauge.storage import checkpoint, new_scratch_path

# The plot area, in SVG units.
WIDTH, HEIGHT = 720, 200

# Mark template arguments: x, bar width, y (top), height, month label, value.
_POINT_TEMPLATE = (
    '<circle cx="%1$.1f" cy="%3$.1f" r="3"><title>%5$s: %6$s</title></circle>'
)
_BAR_TEMPLATE = '<path d="M%1$.1f %3$.1f v%4$.1f" stroke-width="%2$.1f"><title>%5$s: %6$s</title></path>'
_VERTEX_TEMPLATE = "%1$.1f,%3$.1f "

# Chart template arguments: title, marks, y-axis maximum, first month, last month.
_CHART_TEMPLATE = (
    f'<h2>%1$s</h2><svg viewBox="-60 -15 {WIDTH + 80} {HEIGHT + 45}" role="img" aria-label="%1$s">'
    f'<path class="axis" d="M0 0 H{WIDTH} M0 {HEIGHT} H{WIDTH}"/><g>%2$s</g>'
    f'<text x="-8" y="4" text-anchor="end">%3$s</text><text x="-8" y="{HEIGHT + 4}" text-anchor="end">0</text>'
    f'<text y="{HEIGHT + 20}">%4$s</text><text x="{WIDTH}" y="{HEIGHT + 20}" text-anchor="end">%5$s</text></svg>'
)

# Page template arguments: site name and the two charts.
_PAGE_TEMPLATE = (
    '<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"/><title>%1$s</title><style>'
    "body{font-family:sans-serif;max-width:860px;margin:2em auto;color:#222}text{font-size:12px;fill:#555}"
    "g{fill:#2a6fb0;stroke:#2a6fb0}polyline{fill:none;stroke-width:2}.axis{stroke:#ccc}"
    "</style></head><body><h1>%1$s</h1>%2$s%3$s</body></html>"
)


def _escape_html(text: Column) -> Column:
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def _render_marks(template: str, measure: str) -> Column:
    """Return an aggregate that concatenates a site's SVG marks for ``measure`` in date order, at most one per month."""
    height = F.col(measure) / F.col(f"top_{measure}") * HEIGHT
    mark = F.format_string(
        template, "x", "bar_width", HEIGHT - height, height, "year_month", measure
    )
    return F.array_join(
        F.sort_array(F.collect_list(F.struct("year_month", mark.alias("mark")))).mark,
        "",
    )


def _render_chart(title: str, marks: Column, measure: str) -> Column:
    axis_labels = (F.max(f"top_{measure}"), F.min("year_month"), F.max("year_month"))
    return F.format_string(_CHART_TEMPLATE, F.lit(title), marks, *axis_labels)


def render_site_pages(kpis: DataFrame) -> DataFrame:
    """Return the HTML ``content``, file ``name`` and ``month_count`` for each site that has dated KPI rows."""
    site_window = Window.partitionBy("site")
    first_month = F.min("year_month_date").over(site_window)
    month_width = WIDTH / (
        F.months_between(F.max("year_month_date").over(site_window), first_month) + 1
    )
    measures = ("completion_rate", "orders_count")
    points = select_chart_points(kpis, "year_month", *measures).withColumns(
        {
            "x": (F.months_between("year_month_date", first_month) + 0.5) * month_width,
            "bar_width": F.least(month_width * 0.8, F.lit(40)),
            **{
                f"top_{name}": F.greatest(F.max(name).over(site_window), F.lit(1))
                for name in measures
            },
        }
    )
    line = F.format_string(
        '<polyline points="%s"/>%s',
        _render_marks(_VERTEX_TEMPLATE, "completion_rate"),
        _render_marks(_POINT_TEMPLATE, "completion_rate"),
    )
    page = F.format_string(
        _PAGE_TEMPLATE,
        _escape_html(F.col("site")),
        _render_chart("Completion rate by month of creation", line, "completion_rate"),
        _render_chart(
            "Orders per month",
            _render_marks(_BAR_TEMPLATE, "orders_count"),
            "orders_count",
        ),
    )
    pages = points.groupBy("site").agg(
        F.count("*").alias("month_count"), page.alias("content")
    )
    return pages.withColumn("name", file_stem(F.col("site")))


def write_dashboards(kpis: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory ``path`` with one page per site, and return the site-to-file mapping."""
    pages = checkpoint(render_site_pages(repartition_by_file(kpis, "site")))
    write_file_per_row(pages.select("name", "content"), path, "html")
    return pages.selectExpr("site", "concat(name, '.html') AS file_name", "month_count")


def site_dashboards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard page with both charts for each site, and return the site-to-file mapping."""
    return write_dashboards(
        compute_monthly_kpis(*read_orders_and_lots(spark, data_dir)),
        new_scratch_path(spark, "dashboards"),
    )
