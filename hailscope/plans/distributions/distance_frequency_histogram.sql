SELECT bin, lo, hi, n FROM histogram_bins WHERE chart = 'trips per distance'
