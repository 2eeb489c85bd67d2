"""Tables kept between runs, each written only where a run changes it."""
