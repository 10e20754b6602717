import math

from lakeworks.operators import distributions as d


def test_known_values():
    # two-sided t tail, chi-square and F upper tails at textbook points
    assert math.isclose(d.t_two_sided_p(2.0, 10), 0.0733880347, rel_tol=1e-7)
    assert math.isclose(d.t_two_sided_p(1.0, 1), 0.5, rel_tol=1e-9)
    assert math.isclose(d.t_quantile(0.975, 10), 2.228138852, rel_tol=1e-8)
    assert math.isclose(d.t_quantile(0.975, 1e9), 1.959963985, rel_tol=1e-6)
    assert math.isclose(d.chi2_sf(3.841458821, 1), 0.05, rel_tol=1e-7)
    assert math.isclose(d.chi2_sf(2.0, 2), math.exp(-1.0), rel_tol=1e-9)
    closed_form = math.erfc(10 / math.sqrt(2)) + math.sqrt(200 / math.pi) * math.exp(-50)
    assert math.isclose(d.chi2_sf(100.0, 3), closed_form, rel_tol=1e-9)
    assert math.isclose(d.f_sf(2.5 ** 2, 1, 10), d.t_two_sided_p(2.5, 10), rel_tol=1e-9)
    assert math.isclose(d.normal_two_sided_p(1.959963985), 0.05, rel_tol=1e-8)


def test_t_tail_matches_numeric_integral():
    def pdf(x, v):
        return math.exp(math.lgamma((v + 1) / 2) - math.lgamma(v / 2)) / math.sqrt(v * math.pi) * (1 + x * x / v) ** (-(v + 1) / 2)

    for v, t in ((3, 1.7), (7.5, 0.4), (30, 2.9)):
        steps = 200_000
        upper = 60.0
        h = (upper - t) / steps
        area = sum(pdf(t + (i + 0.5) * h, v) for i in range(steps)) * h
        assert math.isclose(d.t_two_sided_p(t, v), 2 * area, rel_tol=1e-4)


def test_omnibus_against_published_scores():
    from lakeworks.operators.regression import omnibus_normality

    def shape(values):
        n, mean = len(values), sum(values) / len(values)
        m2, m3, m4 = (sum((v - mean) ** k for v in values) / n for k in (2, 3, 4))
        return n, m3 / m2 ** 1.5, m4 / m2 ** 2

    # scores of the skewness and kurtosis tests as statistics packages document them
    assert math.isclose(omnibus_normality(*shape([2, 8, 0, 4, 1, 9, 9, 0]))[0], 0.44626385374196975, rel_tol=1e-9)
    assert math.isclose(omnibus_normality(*shape([1, 2, 3, 4, 5, 6, 7, 8000]))[0], 3.571773510360407, rel_tol=1e-9)
    skew_z, kurtosis_z, omnibus, p = omnibus_normality(*shape(range(20)))
    assert math.isclose(kurtosis_z, -1.7058104152122062, rel_tol=1e-9) and abs(skew_z) < 1e-12
    assert math.isclose(omnibus, kurtosis_z ** 2) and math.isclose(p, d.chi2_sf(omnibus, 2), rel_tol=1e-9)
    assert omnibus_normality(7, 0.1, 3.0) == omnibus_normality(50, float("nan"), 3.0) == (None,) * 4
