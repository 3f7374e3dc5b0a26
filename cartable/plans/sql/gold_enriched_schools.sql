SELECT * FROM {silver_build | banded}
