import numpy as np
import pandas as pd
import pytest


@pytest.fixture(scope="session")
def policies() -> pd.DataFrame:
    """Generate synthetic policies. Claims depend on ``strong`` and levels b and d, but not on ``noise`` or ``flat``."""
    rng = np.random.default_rng(0)
    n = 900
    pdf = pd.DataFrame(
        {
            "id": np.arange(n),
            "noise": rng.normal(size=n),
            "strong": rng.normal(size=n),
            "flat": 0.1,
            "z.z": rng.choice(["", "b", "c's", "d"], n, p=[0.4, 0.3, 0.2, 0.1]),
            "only": "one",
        }
    )
    is_risky = pdf["z.z"].isin(["b", "d"])
    pdf["claim"] = (3 * pdf.strong + 4 * is_risky + rng.normal(size=n) > 2).astype(
        float
    )
    pdf["amount"] = pdf.claim * rng.gamma(
        2, np.exp(4 + 0.3 * pdf.strong + 0.5 * is_risky)
    )
    return pdf


@pytest.fixture(scope="session")
def train(spark, policies):
    return spark.createDataFrame(policies[:600]).coalesce(2).checkpoint()


@pytest.fixture(scope="session")
def held_out(spark, policies):
    return spark.createDataFrame(policies[600:]).coalesce(2).checkpoint()
