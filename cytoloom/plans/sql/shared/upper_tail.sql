CASE WHEN chi2 = 0 THEN 1::DOUBLE
     WHEN chi2 > df + 25 * sqrt(df) + 120 THEN 0
     -- The chi-square tail for `chi2` and `df`, from the series of the incomplete gamma function.
     WHEN chi2 > 0 THEN greatest(0, 1 - list_sum([exp((df / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(df / 2 + k + 1))
                                                  FOR k IN range((40 * sqrt(df))::BIGINT + 250)]))
END
