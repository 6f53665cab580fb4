"""In-memory NumPy reference implementations of the model fits, used to compute expected results."""

import hashlib
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from tipsmith.layout import CALENDAR_FIELDS, MEASURES, WEEKEND_FLAGS

DOUBLE_COLUMNS = [
    *(name for name in MEASURES if name not in ("trip_time", "tips")),
    *WEEKEND_FLAGS,
]


def read(data_dir: str, name: str = "cleaned_trips") -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def filter_finite_rows(df: pd.DataFrame, columns: Sequence[str]) -> pd.DataFrame:
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)]


def usable(df: pd.DataFrame) -> pd.DataFrame:
    return filter_finite_rows(df, [*CALENDAR_FIELDS, *DOUBLE_COLUMNS, "tips"])


def filter_within_caps(df: pd.DataFrame) -> pd.DataFrame:
    finite_df = filter_finite_rows(df, ["base_passenger_fare", "tips"])
    return finite_df[(finite_df.base_passenger_fare <= 40) & (finite_df.tips <= 100)]


def compute_train_mask(df: pd.DataFrame) -> np.ndarray:
    hashes = [
        int(hashlib.md5(f"45:{key}".encode()).hexdigest()[:8], 16) for key in df.trip_id
    ]
    return np.array(hashes) < 0.7 * 2**32


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def build_design_matrix(df: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(df)), df[list(columns)].to_numpy(float)])


def fit_least_squares(
    df: pd.DataFrame, columns: Sequence[str], penalty: float = 0.0
) -> np.ndarray:
    """Return the intercept and coefficients, adding any ridge penalty as extra design rows."""
    x = build_design_matrix(df, columns)
    ridge = np.diag(np.sqrt(penalty * len(x)) * x.std(axis=0))
    return np.linalg.lstsq(np.vstack([x, ridge]), np.r_[df.tips, np.zeros(len(ridge))])[
        0
    ]


def fit_lasso(df: pd.DataFrame, columns: Sequence[str], penalty: float) -> np.ndarray:
    """Return the intercept and coefficients under an L1 penalty, using coordinate descent."""
    x = df[list(columns)].to_numpy(float)
    y = df.tips.to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    gram = z.T @ z / len(z)
    target_cov = z.T @ y / len(z)
    weights = np.zeros(len(columns))
    for _ in range(5000):
        for j in range(len(columns)):
            unpenalized = target_cov[j] - gram[j] @ weights + weights[j]
            weights[j] = np.sign(unpenalized) * max(abs(unpenalized) - penalty, 0)
    slopes = weights / x.std(axis=0)
    return np.r_[y.mean() - slopes @ x.mean(axis=0), slopes]


def rank_licenses_by_frequency(train_df: pd.DataFrame) -> dict[str, int]:
    counts = Counter(train_df.hvfhs_license_num.dropna())
    return {
        code: i for i, code in enumerate(sorted(counts, key=lambda c: (-counts[c], c)))
    }


def fit_one_hot(
    train_df: pd.DataFrame,
    categories: Sequence[str] = CALENDAR_FIELDS,
    numbers: Sequence[str] = tuple(DOUBLE_COLUMNS),
    rank_licenses: bool = True,
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit least squares on a dense one-hot design matrix and return a tip prediction function."""
    ranks = rank_licenses_by_frequency(train_df)
    levels = [(name, train_df[name].astype(str).unique()) for name in categories]

    def build_features(df: pd.DataFrame) -> np.ndarray:
        one_hot = [
            df[name].astype(str).to_numpy()[:, None] == values
            for name, values in levels
        ]
        rank = [
            ranks.get(code, len(ranks)) * rank_licenses for code in df.hvfhs_license_num
        ]
        return np.column_stack([build_design_matrix(df, numbers), rank, *one_hot])

    weights = np.linalg.lstsq(build_features(train_df), train_df.tips, rcond=1e-11)[0]
    return lambda df: build_features(df) @ weights


def fit_ridge(
    train_df: pd.DataFrame, penalty: float
) -> Callable[[pd.DataFrame], np.ndarray]:
    """Fit ridge on all standardized features, taking the minimum-norm solution if not unique."""
    ranks = rank_licenses_by_frequency(train_df)

    def build_features(df: pd.DataFrame) -> np.ndarray:
        one_hot = [df[[n]].to_numpy() == train_df[n].unique() for n in CALENDAR_FIELDS]
        rank = [ranks.get(code, len(ranks)) for code in df.hvfhs_license_num]
        return np.column_stack([df[DOUBLE_COLUMNS], rank, *one_hot]).astype(float)

    x = build_features(train_df)
    mean = train_df.tips.mean()
    center = x.mean(axis=0)
    scale = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    augmented = np.vstack(
        [(x - center) / scale, np.sqrt(penalty * len(x)) * np.eye(x.shape[1])]
    )
    weights = np.linalg.lstsq(
        augmented, np.r_[train_df.tips - mean, 0 * center], rcond=1e-11
    )[0]
    return lambda df: mean + (build_features(df) - center) / scale @ weights


def fit_logistic(train_df: pd.DataFrame, features) -> np.ndarray:
    """Fit logistic regression by Newton's method and return each training row's tip probability."""
    numbers = train_df[list(features.continuous)].to_numpy(float)
    one_hot = pd.get_dummies(train_df[list(features.categorical)].astype(str))
    x = np.column_stack([numbers / numbers.std(axis=0), one_hot]).astype(float)
    weights = np.zeros(x.shape[1])
    tipped = train_df.tips.to_numpy() > 0
    for _ in range(40):
        probs = np.exp(-np.logaddexp(0, -x @ weights))
        hessian = x.T * (probs * (1 - probs)) @ x + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (tipped - probs)) / 2
    return probs


def bootstrap(statistic: Callable, *columns, resamples: int = 6000) -> np.ndarray:
    """Compute a statistic on row-level bootstrap resamples, skipping undefined results."""
    rng, columns = np.random.default_rng(1), [np.asarray(column) for column in columns]
    index_samples = (
        rng.integers(len(columns[0]), size=len(columns[0])) for _ in range(resamples)
    )
    estimates = (
        statistic(*(column[indices] for column in columns)) for indices in index_samples
    )
    return np.array([value for value in estimates if value is not None])
