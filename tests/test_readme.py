import re
from pathlib import Path

from tablelearn import cli

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_lists_all_jobs():
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in README] == []


def test_readme_customer_churn_example_runs(spark):
    [example] = [
        code
        for code in re.findall(r"```python\n(.*?)```", README, re.DOTALL)
        if "customers" in code
    ]
    # Synthetic data in which customers with short tenure churn.
    customers_df = spark.range(600).selectExpr(
        "id AS customer_id",
        "id % 37 AS tenure",
        "sin(id) AS spend",
        "id % 3 AS plan",
        "int(id % 37 < 9) AS churned",
    )
    namespace = {"customers": customers_df}
    exec(example, namespace)
    assert namespace["quality"].first().auc_score > 0.95
