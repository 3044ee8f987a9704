SELECT chart[-2:] AS stage, bin, lo, hi, n FROM histogram_bins WHERE chart IN ('fare c2', 'fare c3')
