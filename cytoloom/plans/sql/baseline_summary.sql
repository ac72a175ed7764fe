WITH baseline AS ($baseline_samples)
$baseline_sections
